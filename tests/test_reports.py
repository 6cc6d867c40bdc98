"""Fleet reports on small made-up registries and messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sensorlake.operators import reports as RP

MARCH = dt.date(2026, 3, 1)
RAW = "seq bigint, ingest_ts timestamp, payload string"
DEVICES = "device_id bigint, user_id bigint, device_name string"


def messages(spark, *rows):
    """``rows`` of (seq, hour of 1 March 2026, payload as a dict or text)."""
    made = [(s, dt.datetime(2026, 3, 1, h, tzinfo=dt.timezone.utc), p if isinstance(p, str) else json.dumps(p)) for s, h, p in rows]
    return spark.createDataFrame(made, RAW)


def test_uptime_is_cut_at_midnight_and_ranked(spark):
    hours = [(1, 20, 30), (1, 47, 49), (2, 3, 9), (3, 10, 16), (9, 1, 2)]  # device, start and end from 1 March 0:00
    sessions = spark.createDataFrame(hours, "device_id bigint, a bigint, b bigint").selectExpr(
        "device_id", "timestamp_seconds(1772323200 + a * 3600) as session_start", "timestamp_seconds(1772323200 + b * 3600) as silent_at"
    )
    devices = spark.createDataFrame([(i, None, "d") for i in (1, 2, 3, 4)], DEVICES)
    got = {(r.device_id, r.day.day): r for r in RP.device_uptime(devices, sessions, MARCH, dt.date(2026, 3, 2)).collect()}
    assert set(got) == {(d, day) for d in (1, 2, 3, 4) for day in (1, 2)}
    assert [got[1, d].share for d in (1, 2)] == pytest.approx([4 / 24, 7 / 24])  # what lies on 3 March doesn't count
    assert [got[d, 1].share for d in (2, 3, 4)] == [0.25, 0.25, 0.0] and got[2, 2].share == 0.0
    assert {d: r.unreliable_rank for (d, _), r in got.items()} == {4: 1, 2: 2, 3: 2, 1: 4}
    assert got[1, 1].mean_share == got[1, 2].mean_share == pytest.approx(11 / 48)
    assert RP.device_uptime(devices, sessions.limit(0), None, None).count() == 0


def test_health_trend_compares_with_the_previous_day_that_has_a_row(spark):
    rows = [(1, 0, 80), (1, 1, 60), (1, 72, 100), (2, 5, 50)]
    scored = spark.createDataFrame(rows, "device_id bigint, h bigint, score int").selectExpr("device_id", "timestamp_seconds(1772323200 + h * 3600) as ts", "score")
    got = sorted((r.device_id, r.day.day, r.n_heartbeats, r.mean_score, r.min_score, r.change) for r in RP.health_trend(scored).collect())
    assert got == [(1, 1, 2, 70.0, 60, None), (1, 4, 1, 100.0, 100, 30.0), (2, 1, 1, 50.0, 50, None)]


def test_unregistered_devices_and_the_name_that_was_meant(spark):
    devices = spark.createDataFrame([(7, 1, "Hall"), (5, 1, "hall"), (8, 1, None)], DEVICES)
    first = (1, 3, {"deviceName": " HALL ", "value": 1})
    raw = messages(
        spark, first, first, (2, 2, {"deviceName": " HALL ", "messageType": "health"}), (3, 9, {"deviceName": "Hall", "value": 1}),
        (4, 9, {"deviceName": " ", "value": 1}), (5, 9, {"deviceName": "attic", "value": "x"}), (6, 9, "{"), (7, 8, {"deviceName": "attic"}),
    )
    alerts = messages(spark, (1, 5, {"deviceName": " HALL ", "message": "m"}), (2, 5, {"deviceName": " HALL ", "message": ""}))
    got = {r.device_name: r for r in RP.unregistered_devices(raw, alerts, devices).collect()}
    assert set(got) == {" HALL ", "attic"}
    hall = got[" HALL "]
    assert (hall.n_readings, hall.n_heartbeats, hall.n_alerts, hall.similar_device_id) == (1, 1, 1, 5)
    assert (hall.last_arrival - hall.first_arrival) == dt.timedelta(hours=3)
    assert (got["attic"].n_readings, got["attic"].n_alerts, got["attic"].similar_device_id) == (1, 0, None)


def test_repeated_alerts_and_resends_differ(spark):
    devices = spark.createDataFrame([(1, 1, "d"), (2, None, "free")], DEVICES)
    timed = {"deviceName": "d", "message": "m", "timestamp": "2026-03-01T00:00:00Z"}
    reordered = dict(reversed(timed.items()))
    untimed = {"deviceName": "d", "message": "m"}
    log = messages(spark, (1, 1, timed), (1, 1, timed), (2, 2, timed), (3, 3, reordered), (4, 4, untimed), (5, 5, untimed), (6, 6, {"deviceName": "free", "message": "m"}))
    assert [tuple(r) for r in RP.alert_dedup_stats(log, devices).collect()] == [(1, 5, 2, 2)]
