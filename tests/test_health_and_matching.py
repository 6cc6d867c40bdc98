"""Health score boundaries, status tones and the three sensor-matching tiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import enrich as E
from sensorlake.operators import health as H

HB_SCHEMA = (
    "seq long, mqtt_connected boolean, last_sensor_read_ok boolean, wifi_rssi int, free_heap_bytes long, "
    "min_free_heap_bytes long, uptime_seconds long, restart_reason string"
)

CASES = [
    (True, True, -74, 50000, 20000, 120, 100, "Healthy"),
    (True, True, -75, 50000, 20000, 120, 90, "Healthy"),
    (True, True, -74, 50000, 20000, 119, 85, "Healthy"),
    (True, True, -85, 50000, 20000, 120, 80, "Warning"),
    (True, True, -84, 25000, 19999, 120, 70, "Warning"),
    (False, False, -74, 50000, 20000, 120, 60, "Warning"),
    (False, True, -74, 24999, 20000, 120, 55, "Critical"),
    (False, False, 0, 0, 0, 0, 15, "Critical"),
    (False, False, -127, 0, 0, 0, 0, "Critical"),
]


def test_score_health_boundaries(spark):
    rows = [(i, *c[:6], "watchdog") for i, c in enumerate(CASES)]
    got = {r["seq"]: r for r in H.score_health(spark.createDataFrame(rows, HB_SCHEMA)).collect()}
    for i, case in enumerate(CASES):
        assert (got[i]["score"], got[i]["state"]) == (case[6], case[7]), case
        assert len(got[i]["reasons"]) == 3
    assert got[1]["reasons"] == ["Wi-Fi signal is weaker than ideal.", "MQTT link is connected.", "Sensor reads are succeeding."]
    assert got[2]["reasons"][0] == "Device restarted recently (watchdog)."


def test_status_tones(spark):
    df = spark.createDataFrame(
        [(1, "Inactive"), (2, "alert-offline"), (3, "maintenance"), (4, "active"), (5, None)],
        "device_id long, device_status string",
    ).withColumn("user_id", F.lit(1).cast("long"))
    got = {r["device_id"]: r["tone"] for r in H.flag_devices(df, only_flagged=False).collect()}
    assert got == {1: "offline", 2: "offline", 3: "warning", 4: "live", 5: "live"}


@pytest.mark.parametrize(
    "device, sensor_type, sensor_id, tier",
    [
        (1, "TEMP-erature", 1, 1),
        (1, "ldr", 2, 2),
        (1, "humidity", 3, 2),
        (1, "--", 1, 2),
        (1, None, 1, 2),
        (1, "voltage", 1, 3),
        (2, "ldr", None, 0),
    ],
)
def test_sensor_matching_tiers(spark, device, sensor_type, sensor_id, tier):
    sensors = spark.createDataFrame(
        [(1, 1, "Hall Thermometer", "Temperature"), (2, 1, "Porch LDR", "Light"), (3, 1, "Hum", "Moisture")],
        "sensor_id long, device_id long, name string, sensor_type string",
    )
    readings = spark.createDataFrame([(10, device, sensor_type)], "seq long, device_id long, sensor_type string")
    row = E.match_sensors(readings, sensors).collect()[0]
    assert (row["sensor_id"], row["match_tier"], row["sensor_type"]) == (sensor_id, tier, sensor_type)
