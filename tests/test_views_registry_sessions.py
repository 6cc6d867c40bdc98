"""Dashboard views, bulk registry jobs and feed sessions on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sensorlake.operators import registry as R
from sensorlake.operators import sessions as SS
from sensorlake.operators import views as V

T0 = dt.datetime(2026, 3, 10)
DEVICES = "device_id long, user_id long, device_name string, device_status string, last_seen timestamp_ntz"
SENSORS = (
    "sensor_id long, device_id long, name string, sensor_type string, location string, ip_address string, "
    "description string, created_at timestamp_ntz"
)


def test_sensor_state_keeps_last_twelve_numeric(spark):
    rows = [(1, "d", "k", i, 0, "Temp", str(float(i)), float(i), T0) for i in range(1, 15)]
    rows.append((1, "d", "k", 15, 0, "Temp", "open", None, T0))
    rows.append(rows[3])  # a whole-row copy
    feed = spark.createDataFrame(
        rows, "user_id long, device_key string, sensor_key string, seq long, pos int, label string, value_text string, value double, ts timestamp"
    )
    row = V.sensor_state(feed).collect()[0]
    assert row["value_text"] == "open"
    assert row["history"] == [float(i) for i in range(3, 15)]


def test_scale_history_examples(spark):
    df = spark.createDataFrame(
        [(1, "d", "a", [0.0, 5.0, 10.0]), (1, "d", "b", [-10.0, 0.0]), (1, "d", "c", [])],
        "user_id long, device_key string, sensor_key string, history array<double>",
    )
    got = {r["sensor_key"]: r["levels"] for r in V.scale_history(df).collect()}
    assert got == {"a": [18, 50, 100], "b": [18, 91], "c": []}


def test_alert_feed_keeps_thirty_and_last_values(spark):
    rows = [(1, "dev", None, "t", "m", "warning", float(i), T0 + dt.timedelta(minutes=i), i) for i in range(31)]
    rows.append((1, "dev", "", "t", "m", "critical", 99.0, T0 + dt.timedelta(minutes=30), 100))
    alerts = spark.createDataFrame(
        rows, "user_id long, device_name string, sensor_id string, title string, message string, severity string, value double, ts timestamp, seq long"
    )
    feed = V.alert_feed(alerts).orderBy("rank").collect()
    assert len(feed) == 30
    assert feed[0]["value"] == 99.0 and feed[0]["seq"] == 100
    assert min(r["value"] for r in feed) == 1.0


def test_fleet_health_weighting_and_fallback(spark):
    fleet = spark.createDataFrame(
        [(1, 2, 0, 0), (2, 2, 1, 1), (3, 3, 3, 0), (4, 1, 0, 0)],
        "user_id long, n_total long, n_offline long, n_warning long",
    )
    by_device = spark.createDataFrame([(1, 100), (1, 50)], "user_id long, score int")
    by_alias = spark.createDataFrame([(1, 100)] * 3 + [(1, 50)] * 2, "user_id long, score int")
    dev = {r["user_id"]: r for r in V.fleet_health(by_device, fleet).collect()}
    ali = {r["user_id"]: r for r in V.fleet_health(by_alias, fleet).collect()}
    assert dev[1]["score"] == 75 and ali[1]["score"] == 80
    assert (dev[2]["score"], dev[3]["score"], dev[4]["score"]) == (80, 72, 99)
    assert dev[1]["tone"] == "warning" and dev[4]["tone"] == "healthy" and dev[4]["from_heartbeats"] is False


def test_register_devices_statuses(spark):
    users = spark.createDataFrame([(1, "a", "a@x.example", None, None)], "user_id long, user_name string, email string, address string, phone string")
    devices = spark.createDataFrame([(5, 1, "taken", "online", None)], DEVICES)
    req = spark.createDataFrame(
        [(1, T0, 1, "taken"), (2, T0, 9, "fresh"), (3, T0, 1, "new"), (4, T0, 1, "new"), (5, T0, 1, " \t")],
        "seq long, requested_at timestamp, user_id long, device_name string",
    )
    status, table = R.register_devices(devices, users, req)
    got = {r["seq"]: (r["status"], r["device_id"]) for r in status.collect()}
    assert got == {
        1: ("name_taken", None), 2: ("unknown_user", None), 3: ("accepted", 6), 4: ("duplicate_in_batch", None),
        5: ("invalid", None),
    }
    assert table.where(F.col("device_id") == 6).collect()[0]["device_status"] == "offline"


def test_register_sensors_and_removals(spark):
    devices = spark.createDataFrame([(1, 7, "a", None, None), (2, 7, "b", None, None), (3, 8, "c", None, None)], DEVICES)
    sensors = spark.createDataFrame([(10, 1, "s", "t", "l", None, None, None)], SENSORS)
    req = spark.createDataFrame(
        [(1, T0, 7, "n", "t", "l", " ", ""), (2, T0, 9, "n", "t", "l", None, None)],
        "seq long, requested_at timestamp, user_id long, name string, sensor_type string, location string, ip_address string, description string",
    )
    status, table = R.register_sensors(sensors, devices, req)
    got = {r["seq"]: (r["status"], r["device_id"], r["sensor_id"]) for r in status.collect()}
    assert got == {1: ("accepted", 2, 11), 2: ("no_device", None, None)}
    new = table.where(F.col("sensor_id") == 11).collect()[0]
    assert new["ip_address"] is None and new["description"] is None
    ops = spark.createDataFrame([(1, 1), (2, 2), (3, 99)], "seq long, device_id long")
    removed = {r["seq"]: r["status"] for r in R.remove_devices(devices, sensors, ops)[0].collect()}
    assert removed == {1: "has_sensors", 2: "removed", 3: "not_found"}


def _brute_sessions(times, gap_s):
    out, start, last, n = [], None, None, 0
    for t in sorted(times):
        if last is not None and (t - last).total_seconds() > gap_s:
            out.append((start, last, n))
            start, n = None, 0
        start = start or t
        last, n = t, n + 1
    if last is not None:
        out.append((start, last, n))
    return out


def test_sessions_match_brute_force(spark):
    assert _brute_sessions([T0, T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=21)], 10) == [
        (T0, T0 + dt.timedelta(seconds=10), 2), (T0 + dt.timedelta(seconds=21), T0 + dt.timedelta(seconds=21), 1)
    ]
    rnd = random.Random(11)
    rows, expect = [], set()
    for user in (1, 2, 3):
        t, times = T0, []
        for _ in range(400):
            t += dt.timedelta(seconds=rnd.choice([1, 5, 10, 10, 11, 30, 3600, 7200]))
            times.append(t)
        rows += [(user, x) for x in times]
        expect |= {(user, s, last, n, last + dt.timedelta(seconds=10)) for s, last, n in _brute_sessions(times, 10)}
    df = spark.createDataFrame(rows, "user_id long, ts timestamp")
    for bucket in ("1 hour", "1 day", "1 minute"):
        got = {tuple(r) for r in SS.feed_sessions(df, ["user_id"], "10 seconds", bucket).collect()}
        assert got == expect, bucket


def test_every_feed_message_is_flattened_or_quarantined(spark, sf0001, tmp_path, monkeypatch):
    from sensorlake.plans import streams, views

    # made-up payloads: a plain reading, three levels of arrays, four levels, and both at once
    payloads = ['{"value": 1}', "[[[2]]]", "[[[[3]]]]", "[4, [[[5]]]]"]
    raw = pq.read_table(f"{sf0001}/raw_messages.parquet").slice(0, len(payloads))
    for name, values in (("seq", range(len(payloads))), ("payload", payloads)):
        at = raw.schema.get_field_index(name)
        raw = raw.set_column(at, raw.schema.field(at), pa.array(values, raw.schema.field(at).type))
    tables = tmp_path / "tables"
    tables.mkdir()
    pq.write_table(raw, tables / "raw_messages.parquet")
    for name in ("devices", "sensors"):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), tables / f"{name}.parquet")

    def run_dir(_, name: str) -> str:
        return f"{tmp_path}/{name}"

    monkeypatch.setattr(views, "run_dir", run_dir)
    monkeypatch.setattr(streams, "run_dir", run_dir)
    flat = {r.seq for r in views.flatten_readings(spark, str(tables)).collect()}
    streams.sensor_state_stream(spark, str(tables))
    assert flat == {0, 1, 3}
    for job in ("flatten_readings", "sensor_state_stream"):
        rejects = spark.read.parquet(f"{tmp_path}/{job}/quarantine").collect()
        assert {(r.seq, r.reason, r.payload) for r in rejects} == {(i, "too_deep", payloads[i]) for i in (2, 3)}
