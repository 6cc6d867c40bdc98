"""Normal ranges, training statuses, the isolation forest and alert records."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import anomaly as A

T0 = dt.datetime(2026, 3, 25)
HIST_SCHEMA = "user_id long, device_name string, sensor_type string, ts timestamp, value double"


def history(spark, groups: dict[str, list[float]]):
    rows = []
    for name, values in groups.items():
        rows += [(1, name, "ldr", T0 + dt.timedelta(seconds=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, HIST_SCHEMA)


BASE = [v for v in (20, 21, 22, 23, 24) for _ in range(12)] + [5, 35, 95]


def test_range_scaler_and_training_set(spark):
    hist = history(spark, {"dev": BASE})
    rng = A.fit_normal_range(hist, ["device_name"]).collect()[0]
    assert (rng["q1"], rng["q3"], rng["lower_bound"], rng["upper_bound"]) == (21.0, 23.0, 18.0, 26.0)
    train = A.training_set(hist, A.fit_normal_range(hist, ["device_name"]), ["device_name"])
    assert train.count() == 60
    stats = A.scaler(train, ["device_name"]).collect()[0]
    assert stats["mean"] == pytest.approx(22.0) and stats["scale"] == pytest.approx(math.sqrt(2))


def test_training_statuses(spark):
    hist = history(spark, {
        "few": [22.0] * 49, "capped": [41.0] * 50, "iqr": [-5.0] * 50, "flat": [22.0] * 50, "base": BASE,
    })
    models = {r["device_name"]: r for r in A.train_models(hist, ["device_name"], trees=20).collect()}
    assert {k: m["status"] for k, m in models.items()} == {
        "few": "too_few_rows", "capped": "empty_after_cap", "iqr": "empty_after_iqr", "flat": "ok", "base": "ok",
    }
    flat = models["flat"]
    assert (flat["lower_bound"], flat["upper_bound"], flat["scale"], flat["n_train"]) == (22.0, 22.0, 1.0, 50)
    assert models["few"]["lower_bound"] is None and models["few"]["n_rows"] == 49


def test_alert_records(spark):
    hist = history(spark, {"dev": BASE})
    models = A.train_models(hist, ["device_name"], trees=20)
    readings = spark.createDataFrame(
        [(1, "dev", "ldr", v, T0) for v in (95.0, 26.01, 17.99, 22.0)],
        "seq long, device_name string, sensor_type string, value double, ts timestamp",
    ).withColumn("seq", F.monotonically_increasing_id())
    got = {r["value"]: r for r in A.build_alerts(A.label_readings(readings, models, ["device_name"])).collect()}
    assert got[95.0]["severity"] == "critical"
    assert got[95.0]["message"] == "ldr reading 95.00 exceeded the learned normal range (threshold: 26.00)."
    assert got[26.01]["severity"] == "critical" and got[17.99]["severity"] == "warning"
    assert got[95.0]["threshold"] == 26.0


class FixedShare:
    """Splits every node at the same share of its range, so that the order of the draws doesn't matter."""

    def __init__(self, share):
        self.share = share

    def uniform(self, lo, hi):
        return lo + self.share * (hi - lo)


def _path(tree, x):
    while tree[0] == "node":
        tree = tree[2] if x <= tree[1] else tree[3]
    return tree[1]


def test_one_failing_device_does_not_end_the_training(spark):
    def grow(samples, rng, depth):
        if samples.min() > 30:
            raise ValueError("made up for the test")
        return np.array([20.0]), np.array([0.4, 0.6])

    hist = history(spark, {"good": BASE, "bad": [v + 11 for v in BASE], "few": [1.0]})
    models = {r["device_name"]: r for r in A.train_models(hist, ["device_name"], grow=grow).collect()}
    assert {k: m["status"] for k, m in models.items()} == {"good": "ok", "bad": "failed", "few": "too_few_rows"}
    assert models["bad"]["error"] == "ValueError: made up for the test" and models["bad"]["lower_bound"] is None
    assert models["good"]["error"] is None and models["good"]["n_train"] == 60


def test_model_does_not_depend_on_partitioning(spark):
    values = list(np.random.default_rng(5).normal(25, 3, 400))
    hist = history(spark, {"a": values, "b": [v + 1 for v in values]})
    one = A.train_models(hist.repartition(1), ["device_name"], trees=30)
    many = A.train_models(hist.repartition(7, "ts"), ["device_name"], trees=30)
    cols = ["device_name", "status", "score_threshold", "anomaly_lo", "anomaly_hi", "breaks"]
    assert sorted(one.select(*cols).collect()) == sorted(many.select(*cols).collect())
