"""Registry joins for events: device by exact name, sensor matching, alert owners.

The registry grows with the fleet, so no side is broadcast: both are shuffled, and a task holds its part
of the registry in memory while messages pass by (:func:`join_registry`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import alnum_key
from sensorlake.operators.decode import materialise


def device_by_name(devices: DataFrame) -> DataFrame:
    """One registry row per exact device name: the lowest device_id and its owner."""
    return (
        devices.where(F.col("device_name").isNotNull())
        .groupBy("device_name")
        .agg(F.min("device_id").alias("device_id"), F.min_by("user_id", "device_id").alias("user_id"))
    )


def join_registry(messages: DataFrame, registry: DataFrame, on: str | Column) -> DataFrame:
    """Inner join of decoded messages with a registry table that has one row per key.

    Decoding drops wide parsed columns, after which Spark takes the messages for far smaller than they are.
    Without the hint it may collect all of them at the driver and broadcast them.
    """
    return messages.join(registry.hint("shuffle_hash"), on, "inner")


def attach_device(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Inner join on the exact, case-sensitive device name; adds device_id and user_id."""
    return join_registry(events, device_by_name(devices), "device_name")


def device_sensor_lists(sensors: DataFrame) -> DataFrame:
    """Per device, its sensors in sensor_id order with normalised name and type."""
    entry = F.struct(
        F.col("sensor_id"),
        F.col("name"),
        alnum_key(F.col("sensor_type")).alias("ntype"),
        alnum_key(F.col("name")).alias("nname"),
    )
    return sensors.groupBy("device_id").agg(F.array_sort(F.collect_list(entry)).alias("_sensors"))


def match_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Adds the sensor a reading belongs to (``sensor_id``, ``sensor_name``, ``match_tier``).

    Tier 1: same normalised type.  Tier 2: normalised name contains the type or the
    reverse.  Tier 3: the device's first sensor.  Tier 0: the device has no sensor.
    """
    return match_sensors_with_lists(readings, device_sensor_lists(sensors))


def match_sensors_with_lists(readings: DataFrame, lists: DataFrame) -> DataFrame:
    """``match_sensors`` against precomputed ``device_sensor_lists``.

    The normalised type and the three candidates are computed once per reading."""
    joined = materialise(readings.join(lists.hint("shuffle_hash"), "device_id", "left"), _type=alnum_key(F.col("sensor_type")))
    t, arr = F.col("_type"), F.col("_sensors")
    tiers = materialise(
        joined,
        _same=F.get(F.filter(arr, lambda s: s["ntype"] == t), 0),
        _similar=F.get(F.filter(arr, lambda s: s["nname"].contains(t) | t.contains(s["nname"])), 0),
        _first=F.get(arr, 0),
    )
    names = ["_same", "_similar", "_first"]
    picked = F.coalesce(*names)
    tier = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(names, 1)], F.lit(0))
    return tiers.withColumns(
        {"sensor_id": picked["sensor_id"], "sensor_name": picked["name"], "match_tier": tier.cast("int")}
    ).drop("_type", "_sensors", *names)


def enrich_alerts(alerts: DataFrame, devices: DataFrame) -> DataFrame:
    """Adds the owner by exact device name; fills device_id only where null or empty."""
    return enrich_alerts_with(alerts, device_by_name(devices))


def enrich_alerts_with(alerts: DataFrame, by_name: DataFrame) -> DataFrame:
    """``enrich_alerts`` against a precomputed ``device_by_name`` table."""
    joined = alerts.join(by_name.withColumnRenamed("device_id", "_dev_id"), "device_name", "inner")
    fill = F.when(F.col("device_id").isNull() | (F.col("device_id") == ""), F.col("_dev_id").cast("string"))
    return joined.withColumn("device_id", F.coalesce(fill, F.col("device_id"))).drop("_dev_id")
