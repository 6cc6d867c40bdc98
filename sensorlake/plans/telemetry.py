"""Jobs over the landed device feed: routing, decoding, quarantine, health and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import decode as D
from sensorlake.operators import enrich as E
from sensorlake.operators import health as H
from sensorlake.operators import landing as LN
from sensorlake.operators import latest as L
from sensorlake.session import run_dir
from sensorlake.sources import tables
from sensorlake.sources.sinks import write_quarantine


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "raw_messages")


def read_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Landed messages with their arrival number and time, one row per seq."""
    raw = tables.read_telemetry(spark, tables.table_path(folder, "raw_messages"))
    return tables.distinct_messages(raw)


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    return D.route_messages(_raw(spark, folder))


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_readings(_raw(spark, folder))


def decode_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_heartbeats(_raw(spark, folder)).drop("ingest_ts")


def decode_scoring_input(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_scoring_input(_raw(spark, folder)).drop("ingest_ts")


def decode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_alerts(tables.load(spark, folder, "alert_messages")).drop("ingest_ts")


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that a branch drops, stored as the quarantine table and read back."""
    rejects = D.rejected_messages(
        _raw(spark, folder), tables.load(spark, folder, "alert_messages"), tables.load(spark, folder, "devices")
    )
    path = f"{run_dir(spark, 'rejected_messages')}/quarantine"
    write_quarantine(rejects, path)
    return spark.read.schema(rejects.schema).parquet(path).select(*D.REJECT_COLUMNS)


def score_health(spark: SparkSession, folder: str) -> DataFrame:
    hb = D.decode_heartbeats(_raw(spark, folder))
    return H.score_health(hb).select("seq", "device_name", "ts", "score", "state", "reasons")


def attach_device(spark: SparkSession, folder: str) -> DataFrame:
    readings = D.decode_readings(_raw(spark, folder)).select("seq", "device_name")
    return E.attach_device(readings, tables.load(spark, folder, "devices")).select(
        "seq", "device_name", "device_id", "user_id"
    )


def attached_readings(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    readings = D.decode_readings(_raw(spark, folder), distinct=distinct)
    return E.attach_device(readings, tables.load(spark, folder, "devices"))


def match_sensors(spark: SparkSession, folder: str) -> DataFrame:
    matched = E.match_sensors(attached_readings(spark, folder), tables.load(spark, folder, "sensors"))
    return matched.select("seq", "device_id", "sensor_type", "sensor_id", "sensor_name", "match_tier")


def enrich_alerts(spark: SparkSession, folder: str) -> DataFrame:
    alerts = D.decode_alerts(tables.load(spark, folder, "alert_messages"))
    out = E.enrich_alerts(alerts, tables.load(spark, folder, "devices"))
    return out.select("seq", "device_id", "device_name", "user_id", "severity", "ts")


def scored_heartbeats(spark: SparkSession, folder: str, distinct: bool = False) -> DataFrame:
    """Strict heartbeats of registered devices, scored, with device_id and user_id."""
    hb = D.decode_heartbeats(_raw(spark, folder), distinct=distinct)
    return H.score_health(E.attach_device(hb, tables.load(spark, folder, "devices")))


def latest_health(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_health(scored_heartbeats(spark, folder))


def latest_health_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    out = L.latest_health_by_alias(scored_heartbeats(spark, folder))
    return out.select("user_id", "alias", "device_id", "seq", "score", "state")


def process_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Brings every table that landed messages feed up to date, and accounts for each day's messages."""
    tabs = [tables.load(spark, folder, t) for t in ("raw_messages", "devices", "sensors")]
    return LN.land_messages(*tabs, run_dir(spark, "process_landing"))
