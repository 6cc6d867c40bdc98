"""Drift, ranges per sensor, health behind alerts and outage forecasts against plain searches."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from sensorlake.operators import drift as DR
from sensorlake.operators import outages as O
from sensorlake.operators import reports as RP

DEVICES = "device_id bigint, user_id bigint, device_name string"
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_drift_is_the_largest_gap_between_the_shares(spark):
    rng = random.Random(4)
    old = {d: [rng.choice([1.0, 2.0, 3.5, -1.0, 50.0]) for _ in range(n)] for d, n in {"a": 40, "b": 7, "only old": 3}.items()}
    new = {d: [rng.choice([2.0, 3.5, 4.0]) for _ in range(n)] for d, n in {"a": 31, "b": 4, "only new": 3}.items()}
    odd = [("a", float("nan")), ("a", float("inf")), ("b", float("-inf"))]
    tables = [
        spark.createDataFrame([(d, v) for d, vs in of.items() for v in vs] + odd, "device_name string, value double") for of in (old, new)
    ]
    got = {r.device_name: r for r in DR.model_drift(*tables).collect()}
    assert set(got) == {"a", "b"}
    for d, r in got.items():
        a, b = np.array(old[d]), np.array(new[d])
        distance = max(abs((a <= x).mean() - (b <= x).mean()) for x in [*a, *b])
        assert (r.n_trained, r.n_new) == (len(a), len(b)) and r.distance == pytest.approx(distance)
        assert r["shift"] == pytest.approx(np.median(b) - np.median(a))
        assert r.drifted == (distance > 1.36 * ((len(a) + len(b)) / (len(a) * len(b))) ** 0.5)
    assert DR.model_drift(tables[0].limit(0), tables[1]).count() == 0


def test_sensor_ranges_show_what_the_pooled_range_misses_and_invents(spark):
    rng = random.Random(5)
    values = {
        ("hub", "temp"): [20 + rng.random() for _ in range(60)] + [30.0, 41.0], ("hub", "Humidity %"): [35 + rng.random() for _ in range(60)],
        ("hub", None): [1.0], ("lone", "x"): [5.0, 5.5, 6.0, 25.0], ("stranger", "temp"): [1.0], ("hot", "temp"): [90.0],
        ("bare", "temp"): [3.0],
    }
    rows = [(d, t, v) for (d, t), vs in values.items() for v in vs] + [("lone", "x", float("inf"))]
    history = spark.createDataFrame(rows, "device_name string, sensor_type string, value double")
    devices = spark.createDataFrame([(1, 1, "hub"), (9, 1, "hub"), (2, 1, "lone"), (3, 1, "hot"), (4, 1, "bare")], DEVICES)
    sensors = spark.createDataFrame(
        [(10, 1, "A", "Temp"), (11, 1, "B", "humidity"), (12, 1, "C", "humidity%"), (20, 2, "D", "y"), (30, 3, "E", "temp"), (40, 9, "F", "temp")],
        "sensor_id bigint, device_id bigint, name string, sensor_type string",
    )

    def bounds(vs):
        q1, q3 = np.percentile([v for v in vs if v <= 40], [25, 75])
        return round(max(0, q1 - 1.5 * (q3 - q1)), 6), round(min(40, q3 + 1.5 * (q3 - q1)), 6)

    # no type goes with "Humidity %" but sensor 11's and 12's: the first equal one wins; a reading without a type is the first sensor's
    of_sensor = {10: [("hub", "temp"), ("hub", None)], 11: [("hub", "Humidity %")], 20: [("lone", "x")]}
    got = {r.sensor_id: r for r in DR.sensor_ranges(history, devices, sensors).collect()}
    assert set(got) == set(of_sensor)
    for sensor, keys in of_sensor.items():
        own, device = [v for k in keys for v in values[k]], [v for k, vs in values.items() if k[0] == keys[0][0] for v in vs]
        (lo, hi), (dlo, dhi) = bounds(own), bounds(device)
        out = [(not lo <= v <= hi, not dlo <= v <= dhi) for v in own]
        r = got[sensor]
        assert (r.lower_bound, r.upper_bound) == pytest.approx((lo, hi))
        assert (r.n_values, r.n_outside, r.n_missed, r.n_invented) == (
            len(own), sum(a for a, _ in out), sum(a and not b for a, b in out), sum(b and not a for a, b in out)
        )
    assert got[10].n_missed > 0 and (got[20].n_missed, got[20].n_invented) == (0, 0)


def test_alerts_meet_the_last_heartbeat_measured_before_them(spark):
    rng = random.Random(6)
    names = ["a", "b", "quiet"]
    alerts = [(i, rng.choice(names), START + dt.timedelta(hours=rng.randint(0, 120)), "info") for i in range(80)] + [(99, "unknown", START, "info")]
    beats = [(i, rng.choice("ab"), START + dt.timedelta(hours=6 * rng.randint(2, 18)), i, "s", [str(i)]) for i in range(40)]
    got = RP.explain_alerts(
        spark.createDataFrame([(s, d, t, v, "sent id") for s, d, t, v in alerts], "seq bigint, device_name string, ts timestamp, severity string, device_id string"),
        spark.createDataFrame(beats + beats[:3], "seq bigint, device_name string, ts timestamp, score int, state string, reasons array<string>"),
        spark.createDataFrame([(5, None, "a"), (4, 1, "a"), (6, 1, "b"), (7, 1, "quiet")], DEVICES),
    ).collect()
    want = {}
    for seq, name, ts, _ in alerts[:-1]:
        last = max(((b[2], b[0]) for b in beats if b[1] == name and b[2] <= ts), default=None)
        want[seq] = ({"a": 4, "b": 6, "quiet": 7}[name], *((last[1], (ts - last[0]).total_seconds(), last[1]) if last else (None,) * 3))
    assert len(got) == len(want) and {r.seq: (r.device_id, r.health_seq, r.age_seconds, r.score) for r in got} == want


def made_readings(n_devices: int = 60, n_days: int = 25):
    """Made-up readings: some devices fail for days in a row, and a tenth of the days arrive two days late."""
    rng = random.Random(7)
    rows = []
    for d in range(n_devices):
        up = True
        for day in range(n_days):
            up = rng.random() < (0.9 if up else 0.25)
            if up:
                ts = START + dt.timedelta(days=day, hours=rng.randint(0, 22))
                rows.append((d, ts, ts + (dt.timedelta(days=2) if rng.random() < 0.1 else dt.timedelta(minutes=1))))
    return rows


def test_outage_risk_beats_plain_shares_and_never_looks_ahead(spark):
    rows, n_days = made_readings(), 25
    devices = spark.createDataFrame([(d, 1, "d") for d in range(61)], DEVICES)  # the last one never sends
    first, last = START.date(), START.date() + dt.timedelta(days=n_days - 1)

    def forecast(readings):
        table = spark.createDataFrame(readings, "device_id bigint, ts timestamp, ingest_ts timestamp")
        return {(r.device_id, (r.day - first).days): r for r in O.outage_risk(devices, table, first, last).collect()}

    got = forecast(rows)
    assert set(got) == {(d, day) for d in range(61) for day in range(1, n_days)}
    active = {(d, (ts.date() - first).days) for d, ts, _ in rows}
    assert all(r.was_silent == (key not in active) and 0 <= r.risk <= 1 for key, r in got.items())

    def known(day):
        return {(d, (ts.date() - first).days) for d, ts, arrived in rows if arrived < START + dt.timedelta(days=day)}

    errors = np.zeros(3)
    for day in range(1, n_days):
        seen = {k for k in known(day) if k[1] < day}
        fleet = 1 - len(seen) / (61 * day)
        for d in range(61):
            own = 1 - sum((d, t) in seen for t in range(day)) / day
            errors += [(f - got[d, day].was_silent) ** 2 for f in (got[d, day].risk, own, fleet)]
    assert errors[0] < 0.9 * min(errors[1:])

    cut = 12
    early = forecast([r for r in rows if r[2] < START + dt.timedelta(days=cut)])
    assert all(early[d, day].risk == pytest.approx(got[d, day].risk) for d in range(61) for day in range(1, cut + 1))
    assert O.outage_risk(devices, spark.createDataFrame([], "device_id bigint, ts timestamp, ingest_ts timestamp"), None, None).count() == 0
