"""Fleet reports over a folder of tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date
from sensorlake.operators import decode as D
from sensorlake.operators import health as H
from sensorlake.operators import outages as O
from sensorlake.operators import reports as RP
from sensorlake.plans.streams import silent_devices
from sensorlake.plans.telemetry import attached_readings, scored_heartbeats
from sensorlake.sources.tables import load


def landed_days(spark: SparkSession, folder: str) -> tuple[datetime.date | None, datetime.date | None]:
    """The first and last UTC date on which messages landed."""
    arrival = utc_date(F.col("ingest_ts"))
    return tuple(load(spark, folder, "raw_messages").agg(F.min(arrival), F.max(arrival)).first())


def device_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each day every device was active, over the days on which messages landed."""
    first, last = landed_days(spark, folder)
    return RP.device_uptime(load(spark, folder, "devices"), silent_devices(spark, folder), first, last)


def health_trend(spark: SparkSession, folder: str) -> DataFrame:
    return RP.health_trend(scored_heartbeats(spark, folder, distinct=True))


def explain_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The device's own health when an alert was raised, to tell a failing device from a real anomaly."""
    alerts = D.decode_alerts(load(spark, folder, "alert_messages"))
    beats = H.score_health(D.decode_heartbeats(load(spark, folder, "raw_messages"), distinct=False))
    return RP.explain_alerts(alerts, beats, load(spark, folder, "devices"))


def outage_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Which devices are likely to stay silent, for each day as it was known when the day began."""
    readings = attached_readings(spark, folder, distinct=False).select("device_id", "ts", "ingest_ts")
    return O.outage_risk(load(spark, folder, "devices"), readings, *landed_days(spark, folder))


def unregistered_devices(spark: SparkSession, folder: str) -> DataFrame:
    return RP.unregistered_devices(*(load(spark, folder, t) for t in ("raw_messages", "alert_messages", "devices")))


def alert_dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats in the alert log, which is delivered over a link that may send an alert again."""
    return RP.alert_dedup_stats(load(spark, folder, "alert_log"), load(spark, folder, "devices"))
