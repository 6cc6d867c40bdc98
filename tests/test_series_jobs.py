"""Stored summaries, exact quantiles and what is built on them, on small made-up series."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sensorlake.functions.ranking import quantiles, running_counts, value_counts
from sensorlake.operators import anomaly as A
from sensorlake.operators import rollup as RU
from sensorlake.plans import anomaly
from sensorlake.sources import series as S
from sensorlake.sources import tables
from tests.conftest import assert_same_rows


def series(spark, rows):
    """``rows`` of (user, device, type, seconds from midnight of 1 March 2026 UTC, value, seq)."""
    df = spark.createDataFrame(rows, "user_id bigint, device_name string, sensor_type string, s bigint, value double, seq bigint")
    ts = "timestamp_seconds(1772323200 + s)"
    return df.selectExpr("user_id", "device_name", "sensor_type", f"{ts} as ts", "value", "date_add(date'2026-03-01', cast(floor(s / 86400) as int)) as event_date", "seq")


def test_landing_in_parts_in_any_order_and_twice_gives_one_rollup(spark, sf0001, tmp_path):
    points = tables.load(spark, sf0001, "series").cache()
    want = RU.hourly_summaries(points).where("n_points > 0")
    parts = [points.where(f"pmod(hash(seq), 3) = {k}") for k in range(3)]
    random.Random(1).shuffle(parts)
    for part in [*parts, parts[0]]:
        RU.land_points(spark, part, str(tmp_path / "series"), str(tmp_path / "hours"))
    got = RU.read_rollup(spark, str(tmp_path / "hours"))
    assert_same_rows(got.toPandas(), want.select(*got.columns).toPandas())
    files = sorted((tmp_path / "hours").rglob("part-*.parquet"))
    RU.land_points(spark, parts[1], str(tmp_path / "series"), str(tmp_path / "hours"))
    stored = spark.read.schema(RU.ROLLUP_SCHEMA).parquet(str(tmp_path / "hours"))
    assert stored.count() == stored.distinct().count() and set(files) <= set((tmp_path / "hours").rglob("part-*.parquet"))


def test_a_late_write_corrects_its_hour_only(spark, tmp_path):
    def land(*rows):
        RU.land_points(spark, series(spark, rows), str(tmp_path / "series"), str(tmp_path / "hours"))

    land((1, "d", "t", 10, 5.0, 1), (1, "d", "t", 20, 7.0, 2), (1, "d", None, 30, 1.0, 3), (1, "d", "t", 3600, 2.0, 4))
    land((1, "d", "t", 20, 9.0, 6), (1, "d", "t", 3600, float("nan"), 7), (1, "d", "t", 5, 4.0, 5))
    got = RU.read_rollup(spark, str(tmp_path / "hours")).selectExpr("sensor_type", "hour(hour)", "n_points", "min_value", "max_value", "mean_value", "last_value")
    assert sorted(map(tuple, got.collect()), key=str) == [("t", 0, 3, 4.0, 9.0, 6.0, 9.0), (None, 0, 1, 1.0, 1.0, 1.0, 1.0)]


def test_quantiles_of_large_small_null_and_no_keys(spark):
    rng = np.random.default_rng(2)
    groups = {"hot": rng.normal(20, 9, 4000).round(1), "one": np.array([3.5]), "two": np.array([1.0, 2.0]), None: rng.integers(-5, 5, 77) / 2}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in groups.items() for v in vs], "k string, value double").repartition(6)
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.k: r for r in quantiles(value_counts(rows, ["k"]), ["k"], shares, F.sum("n").alias("n")).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].n == len(values) and np.allclose(got[k].quantiles, np.quantile(values, shares))
    everything = quantiles(value_counts(rows, []), [], shares).first().quantiles
    assert np.allclose(everything, np.quantile(np.concatenate(list(groups.values())), shares))


def test_running_counts_place_values_over_all_ranges(spark):
    counts = spark.range(5000).selectExpr("pmod(id * 37, 5000) as value", "1 + id % 3 as n")
    rows = sorted((r.value, r.n, r.before, r.overall) for r in running_counts(counts, []).collect())
    total = 0
    for value, n, before, overall in rows:
        assert before == total and overall == 9999
        total += n
    assert total == 9999


def test_backtest_bounds_equal_the_nightly_training(spark, sf001):
    got = anomaly.backtest_models(spark, sf001).toPandas()
    assert len(got) == len(got[["day", "device_name"]].drop_duplicates()) > 0
    assert (got.n_out_of_range <= got.n_anomalous).all() and (got.n_anomalous <= got.n_points).all()
    inside, forest = (got.n_points - got.n_out_of_range).sum(), (got.n_anomalous - got.n_out_of_range).sum()
    assert 0.005 <= forest / inside <= 0.05
    points = S.compact_series(tables.load(spark, sf001, "series")).where("not isnan(value)")
    for day in ("2026-03-05", "2026-03-20"):
        models = A.train_models(S.scan_history(points, f"{day}T00:00:00Z"), ["device_name"], trees=2)
        judged = points.where(f"event_date = date'{day}'").join(models.where("status = 'ok'"), "device_name")
        want = judged.groupBy("device_name").agg(
            F.round(F.first("lower_bound"), 6).alias("lower_bound"), F.round(F.first("upper_bound"), 6).alias("upper_bound"), F.count("*").alias("n_points")
        )
        mine = got[got.day.astype(str) == day][want.columns]
        assert len(mine)
        assert_same_rows(mine, want.toPandas())
