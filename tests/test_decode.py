"""Decoders, routing and quarantine reasons on hand-made payloads, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import decode as D

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def raw(spark, payloads):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq long, ingest_ts timestamp, payload string")


def by_seq(df):
    return {r["seq"]: r for r in df.collect()}


READING = '{"deviceName":"dev-1","sensorType":"temperature","value":22.5,"timestamp":"2026-03-01T10:00:00Z","ipAddress":"192.0.2.1"}'


def test_route_messages(spark):
    payloads = [
        READING,
        '{"messageType":" HEALTH ","deviceName":"dev-1"}',
        '{"MessageType":"status","deviceName":"dev-1"}',
        '{"messageType":7}',
        '{"messageType":null}',
        '{"messageType":""}',
        "[1, 2]",
        "not json",
        '"open"',
    ]
    got = by_seq(D.route_messages(raw(spark, payloads)))
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert got[1]["message_type"] == "sensor" and got[1]["to_scoring"] and got[1]["to_storage"]
    assert got[2]["message_type"] == "health" and got[2]["to_health"] and not got[2]["to_storage"]
    assert got[3]["message_type"] == "status" and got[3]["to_storage"] and not got[3]["to_scoring"]
    assert got[4]["message_type"] is None and not (got[4]["to_storage"] or got[4]["to_health"] or got[4]["to_scoring"])
    assert got[5]["message_type"] == "sensor" and got[6]["message_type"] == "sensor"


def test_strict_reading_rules(spark):
    payloads = [
        READING,
        '{"DEVICENAME":"dev-1","Value":3}',  # any key casing; no time -> arrival time
        '{"deviceName":"dev-1","value":null}',
        '{"deviceName":"dev-1","value":"21.5"}',
        '{"deviceName":"dev-1","value":true}',
        '{"deviceName":"dev-1"}',  # value absent -> 0.0
        '{"deviceName":"dev-1","value":1,"timestamp":"yesterday"}',
        '{"deviceName":"dev-1","value":1,"timestamp":"2024"}',
        '{"deviceName":"dev-1","value":1,"Value":2}',  # two keys equal ignoring case
        '{"deviceName":"dev-1","value":1e400}',  # infinity
        '{"messageType":"status","deviceName":" dev-1 ","value":4,"timestamp":"2026-03-01T10:00:00.250Z"}',
    ]
    got = by_seq(D.decode_readings(raw(spark, payloads)))
    assert set(got) == {1, 2, 6, 11}
    assert got[1]["value"] == 22.5 and got[1]["ts"] == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert got[2]["value"] == 3.0 and got[2]["ts"] == T0 + dt.timedelta(seconds=1) and got[2]["sensor_type"] is None
    assert got[6]["value"] == 0.0
    assert got[11]["device_name"] == " dev-1 " and got[11]["ts"] == dt.datetime(2026, 3, 1, 10, 0, 0, 250000)


def test_lenient_scoring_rules(spark):
    payloads = [
        READING,
        '{"DeviceName":"dev-1","Value":"21.5","SensorId":3}',
        '{"deviceName":"dev-1","value":true,"sensorType":""}',
        '{"deviceName":"dev-1","value":"21.5 C"}',
        '{"deviceName":"dev-1"}',
        '{"deviceName":"","value":1}',
        '{"messageType":"status","deviceName":"dev-1","value":1}',
        '{"deviceName":"dev-1","value":1,"timestamp":"n/a"}',
        '{"deviceName":"dev-1","value":null,"Value":5}',  # camelCase null falls through to PascalCase
    ]
    got = by_seq(D.decode_scoring_input(raw(spark, payloads)))
    assert set(got) == {1, 2, 3, 9}
    assert got[2]["value"] == 21.5 and got[2]["sensor_id"] == "3" and got[2]["sensor_type"] == "unknown"
    assert got[3]["value"] == 1.0 and got[3]["sensor_type"] == "unknown"
    assert got[9]["value"] == 5.0


def test_heartbeat_defaults_and_rejections(spark):
    payloads = [
        '{"messageType":"health","deviceName":"dev-1","uptimeSeconds":3600,"wifiRssi":-127,"freeHeapBytes":150000,'
        '"minFreeHeapBytes":120000,"restartReason":"power_on","mqttConnected":true,"lastSensorReadOk":true}',
        '{"messageType":"health"}',
        '{"messageType":"health","deviceName":"dev-1","uptimeSeconds":"3600"}',
        '{"messageType":"health","deviceName":"dev-1","uptimeSeconds":-1}',
        '{"messageType":"health","deviceName":"dev-1","uptimeSeconds":4494.0}',
        '{"messageType":"health","deviceName":"dev-1","mqttConnected":"true"}',
    ]
    got = by_seq(D.decode_heartbeats(raw(spark, payloads)))
    assert set(got) == {1, 2}
    assert got[1]["wifi_rssi"] == -127 and got[1]["mqtt_connected"] is True
    blank = got[2]
    assert blank["device_name"] == "" and blank["restart_reason"] == "" and blank["uptime_seconds"] == 0
    assert blank["mqtt_connected"] is False and blank["last_sensor_read_ok"] is False


def test_alert_decoding(spark):
    payloads = [
        '{"deviceName":"dev-1","sensorType":"temperature","severity":" HIGH ","message":"Too warm","value":95,'
        '"threshold":26,"timestamp":"2026-03-01T00:00:06Z","deviceId":12}',
        '{"deviceName":"dev-1","message":"  "}',
        '{"deviceName":" ","message":"x"}',
        '{"deviceName":"dev-1","message":"x","severity":"LOW","title":""}',
        '{"deviceName":"dev-1","message":"x","severity":"Error","timestamp":"soon"}',
        '{"deviceName":"dev-1","message":"x","severity":null}',
    ]
    got = by_seq(D.decode_alerts(raw(spark, payloads)))
    assert set(got) == {1, 4, 6}
    assert got[1]["severity"] == "critical" and got[1]["title"] == "Anomaly detected" and got[1]["device_id"] == "12"
    assert got[4]["severity"] == "info" and got[4]["title"] == "Anomaly detected"
    assert got[6]["severity"] == "warning"


def test_rejection_reasons(spark):
    payloads = [
        "not json",
        "[1]",
        '{"deviceName":"dev-1","value":"21.5"}',
        '{"value":1}',
        '{"deviceName":"DEV-1","value":1}',
        READING,
        '{"a":1,"a":2}',  # exact repeated key
    ]
    devices = spark.createDataFrame([(1, 1, "dev-1", "online", None)], "device_id long, user_id long, device_name string, device_status string, last_seen timestamp_ntz")
    rej = D.rejected_messages(raw(spark, payloads), None, devices)
    got = {(r["seq"], r["branch"]): r["reason"] for r in rej.collect()}
    assert got[(1, "storage")] == "malformed_json" and got[(1, "scoring")] == "malformed_json"
    assert got[(2, "storage")] == "not_object" and got[(2, "health")] == "not_object"
    assert got[(3, "storage")] == "bad_field" and (3, "scoring") not in got
    assert got[(4, "storage")] == "missing_device" and got[(4, "scoring")] == "missing_device"
    assert got[(5, "storage")] == "unknown_device" and (5, "scoring") not in got
    assert not any(seq == 6 for seq, _ in got)
    assert got[(7, "storage")] == "malformed_json"


@pytest.mark.parametrize("repeat", [1, 3])
def test_whole_row_copies_count_once(spark, repeat):
    df = raw(spark, [READING])
    copies = df
    for _ in range(repeat - 1):
        copies = copies.unionByName(df)
    assert D.decode_readings(copies).count() == 1


def test_what_materialised_columns_share_is_computed_below_the_generator(spark):
    """A projection evaluates a shared expression once, a generator each time."""
    text = spark.range(3).select(F.col("id").cast("string").alias("t"))
    out = D.materialise(text, a=F.reverse("t"), b=F.concat(F.reverse("t"), F.lit("!")))
    assert [tuple(r) for r in out.orderBy("t").collect()] == [(str(i), str(i), f"{i}!") for i in range(3)]
    plan = out._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("reverse" in line for line in plan if "Generate" in line)
