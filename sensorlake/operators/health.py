"""Device health: heartbeat scoring and status tones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Penalty rules, applied to a start of 100 and clamped at 0.
MQTT_PENALTY = 25
READ_PENALTY = 15
RSSI_VERY_WEAK, RSSI_VERY_WEAK_PENALTY = -85, 20
RSSI_WEAK, RSSI_WEAK_PENALTY = -75, 10
HEAP_CRITICAL, HEAP_CRITICAL_PENALTY = 25000, 20
HEAP_LOW, HEAP_LOW_PENALTY = 50000, 10
MIN_HEAP_LOW, MIN_HEAP_PENALTY = 20000, 10
UPTIME_RECENT, UPTIME_PENALTY = 120, 15
HEALTHY_FROM, WARNING_FROM = 85, 60

# Reason texts shown with a score.
MSG_MQTT_DOWN = "MQTT link is disconnected."
MSG_READS_FAILING = "Recent sensor reads are failing."
MSG_RSSI_VERY_WEAK = "Wi-Fi signal is very weak."
MSG_RSSI_WEAK = "Wi-Fi signal is weaker than ideal."
MSG_HEAP_CRITICAL = "Free heap is critically low."
MSG_HEAP_LOW = "Free heap headroom is shrinking."
MSG_MIN_HEAP = "Minimum heap dipped recently."
MSG_RESTARTED = "Device restarted recently ({})."
MSG_MQTT_UP = "MQTT link is connected."
MSG_READS_OK = "Sensor reads are succeeding."
MSG_RSSI_OK = "Wi-Fi signal is stable."
MSG_HEAP_OK = "Heap headroom is healthy."
MSG_UPTIME_OK = "Uptime looks stable."
WAITING = "Waiting for health data."


def health_state(score: Column) -> Column:
    return (
        F.when(score >= HEALTHY_FROM, F.lit("Healthy"))
        .when(score >= WARNING_FROM, F.lit("Warning"))
        .otherwise(F.lit("Critical"))
    )


def score_health(heartbeats: DataFrame) -> DataFrame:
    """Adds ``score`` (0-100), ``state`` and the first three ``reasons`` to each heartbeat."""
    mqtt, read_ok = F.col("mqtt_connected"), F.col("last_sensor_read_ok")
    rssi, heap, min_heap = F.col("wifi_rssi"), F.col("free_heap_bytes"), F.col("min_free_heap_bytes")
    uptime = F.col("uptime_seconds")
    penalty = (
        F.when(~mqtt, MQTT_PENALTY).otherwise(0)
        + F.when(~read_ok, READ_PENALTY).otherwise(0)
        + F.when(rssi <= RSSI_VERY_WEAK, RSSI_VERY_WEAK_PENALTY).when(rssi <= RSSI_WEAK, RSSI_WEAK_PENALTY).otherwise(0)
        + F.when(heap < HEAP_CRITICAL, HEAP_CRITICAL_PENALTY).when(heap < HEAP_LOW, HEAP_LOW_PENALTY).otherwise(0)
        + F.when(min_heap < MIN_HEAP_LOW, MIN_HEAP_PENALTY).otherwise(0)
        + F.when(uptime < UPTIME_RECENT, UPTIME_PENALTY).otherwise(0)
    )
    score = F.greatest(F.lit(100) - penalty, F.lit(0)).cast("int")
    restarted = F.concat(
        F.lit(MSG_RESTARTED.split("{}")[0]), F.col("restart_reason"), F.lit(MSG_RESTARTED.split("{}")[1])
    )
    negatives = F.array(
        F.when(~mqtt, F.lit(MSG_MQTT_DOWN)),
        F.when(~read_ok, F.lit(MSG_READS_FAILING)),
        F.when(rssi <= RSSI_VERY_WEAK, F.lit(MSG_RSSI_VERY_WEAK)).when(rssi <= RSSI_WEAK, F.lit(MSG_RSSI_WEAK)),
        F.when(heap < HEAP_CRITICAL, F.lit(MSG_HEAP_CRITICAL)).when(heap < HEAP_LOW, F.lit(MSG_HEAP_LOW)),
        F.when(min_heap < MIN_HEAP_LOW, F.lit(MSG_MIN_HEAP)),
        F.when(uptime < UPTIME_RECENT, restarted),
    )
    positives = F.array(
        F.when(mqtt, F.lit(MSG_MQTT_UP)),
        F.when(read_ok, F.lit(MSG_READS_OK)),
        F.when(rssi > RSSI_WEAK, F.lit(MSG_RSSI_OK)),
        F.when(heap >= HEAP_LOW, F.lit(MSG_HEAP_OK)),
        F.when(uptime >= UPTIME_RECENT, F.lit(MSG_UPTIME_OK)),
    )
    reasons = F.slice(F.concat(F.array_compact(negatives), F.array_compact(positives)), 1, 3)
    return (
        heartbeats.withColumn("score", score)
        .withColumn("state", health_state(F.col("score")))
        .withColumn("reasons", reasons)
    )


# Status words that give a device a tone on the dashboard, checked in this order.
OFFLINE_WORDS = ("offline", "disconnected", "inactive")
WARNING_WORDS = ("warning", "alert", "maintenance")


def status_tone(status: Column) -> Column:
    s = F.lower(status)
    offline = F.lit(False)
    for w in OFFLINE_WORDS:
        offline = offline | s.contains(w)
    warning = F.lit(False)
    for w in WARNING_WORDS:
        warning = warning | s.contains(w)
    return (
        F.when(F.coalesce(offline, F.lit(False)), F.lit("offline"))
        .when(F.coalesce(warning, F.lit(False)), F.lit("warning"))
        .otherwise(F.lit("live"))
    )


def flag_devices(devices: DataFrame, only_flagged: bool = True) -> DataFrame:
    """Tone of each device from its status text; by default only the flagged ones."""
    out = devices.select(
        "device_id", "user_id", "device_status", status_tone(F.col("device_status")).alias("tone")
    )
    return out.where(F.col("tone") != "live") if only_flagged else out
