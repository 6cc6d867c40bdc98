"""Dashboard jobs: the live feed, sensor state and cards, alert feeds and fleet scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import decode as D
from sensorlake.operators import enrich as E
from sensorlake.operators import feed as FD
from sensorlake.operators import health as H
from sensorlake.operators import latest as L
from sensorlake.operators import live as LV
from sensorlake.operators import registry as R
from sensorlake.operators import views as V
from sensorlake.plans.telemetry import scored_heartbeats
from sensorlake.session import run_dir
from sensorlake.sources import tables
from sensorlake.sources.sinks import write_owner_feed, write_quarantine


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


# ---------------------------------------------------------------- feed rows


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's readings; messages with arrays too deep to flatten go to the quarantine table."""
    raw = _t(spark, folder, "raw_messages")
    write_quarantine(FD.too_deep(raw), f"{run_dir(spark, 'flatten_readings')}/quarantine")
    return FD.flatten_readings(D.with_route(D.parse_objects(raw)))


def flatten_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).distinct()


def resolved_feed(spark: SparkSession, folder: str) -> DataFrame:
    return V.resolve_devices(_feed(spark, folder), _t(spark, folder, "devices"), _t(spark, folder, "sensors"))


def resolve_devices(spark: SparkSession, folder: str) -> DataFrame:
    return resolved_feed(spark, folder).select("seq", "pos", "device_key", "device_id", "user_id").distinct()


def device_view(spark: SparkSession, folder: str) -> DataFrame:
    return V.device_view(_t(spark, folder, "devices"), _t(spark, folder, "sensors")).drop("device_id")


def owned_state(state: DataFrame, winners: DataFrame) -> DataFrame:
    """The state of sensors whose device key stands for a device with an owner."""
    owned = V.resolve_with(state, winners).where(F.col("user_id").isNotNull())
    return owned.select("user_id", *state.columns)


def _state(spark: SparkSession, folder: str, first: bool = False) -> DataFrame:
    """Each sensor's state; devices are looked up for it and not for every reading."""
    winners = V.alias_winners(_t(spark, folder, "devices"), _t(spark, folder, "sensors"))
    return owned_state(V.sensor_state(_feed(spark, folder), first=first), winners)


def sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder)


def scale_history(spark: SparkSession, folder: str) -> DataFrame:
    return V.scale_history(_state(spark, folder))


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return V.sensor_cards(_t(spark, folder, "devices"), _t(spark, folder, "sensors"), _state(spark, folder, first=True))


def sensor_cards(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder)


def device_summary(spark: SparkSession, folder: str) -> DataFrame:
    return V.device_summary(_cards(spark, folder), _t(spark, folder, "sensors"))


# ---------------------------------------------------------------- alerts


def owned_alerts(spark: SparkSession, folder: str) -> DataFrame:
    alerts = D.decode_alerts(_t(spark, folder, "alert_messages"))
    return E.enrich_alerts(alerts, _t(spark, folder, "devices"))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    return V.alert_feed(owned_alerts(spark, folder))


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    return V.alert_summary(alert_feed(spark, folder), R.fleet_status(_t(spark, folder, "devices")))


def conform_alerts(spark: SparkSession, folder: str) -> DataFrame:
    parsed = D.parse_feed(_t(spark, folder, "alert_messages"))
    return FD.conform_alerts(parsed).distinct()


def conform_devices(spark: SparkSession, folder: str) -> DataFrame:
    return FD.conform_devices(_t(spark, folder, "device_exports"))


# ---------------------------------------------------------------- health views


def fleet_health(spark: SparkSession, folder: str) -> DataFrame:
    snaps = L.latest_health(scored_heartbeats(spark, folder))
    return V.fleet_health(snaps, R.fleet_status(_t(spark, folder, "devices")))


def fleet_health_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    snaps = L.latest_health_by_alias(scored_heartbeats(spark, folder))
    return V.fleet_health(snaps, R.fleet_status(_t(spark, folder, "devices"))).drop("from_heartbeats")


def device_health(spark: SparkSession, folder: str) -> DataFrame:
    scored = scored_heartbeats(spark, folder)
    return V.device_health(_t(spark, folder, "devices"), L.latest_health_by_alias(scored), L.latest_health(scored))


def current_ip(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "raw_messages")
    devices = _t(spark, folder, "devices")
    read = D.read_branches(raw, "storage", "health")
    is_beat = D.kept("health")
    sent = read.where(D.kept("storage") | is_beat).select(
        "ingest_ts", "seq", F.when(is_beat, F.lit("health")).otherwise(F.lit("reading")).alias("source"),
        *[F.when(is_beat, F.col(f"health.{c}")).otherwise(F.col(f"storage.{c}")).alias(c) for c in ("device_name", "ip_address")],
    )
    messages = E.attach_device(sent, devices).select("device_id", "ip_address", "ingest_ts", "seq", "source")
    decoded_alerts = D.decode_alerts(_t(spark, folder, "alert_messages"), distinct=False).drop("device_id")
    alerts = E.attach_device(decoded_alerts, devices).select(
        "device_id", "ip_address", "ingest_ts", "seq", F.lit("alert").alias("source")
    )
    return V.current_ip(devices, _t(spark, folder, "sensors"), messages.unionByName(alerts))


# ---------------------------------------------------------------- live feed

def live_feed(spark: SparkSession, folder: str) -> DataFrame:
    return LV.live_feed(_t(spark, folder, "raw_messages"), _t(spark, folder, "devices"), _t(spark, folder, "sensors"))


def conform_health(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "raw_messages")
    beats = H.score_health(E.attach_device(D.decode_heartbeats(raw), _t(spark, folder, "devices")))
    events = beats.select(
        "seq", "ts",
        F.to_json(F.struct(
            F.col("device_id").alias("deviceId"), F.col("device_name").alias("deviceName"), "score", "state", "reasons"
        )).alias("payload"),
    )
    return FD.conform_health(events)


def _as_json(columns: list[str]) -> Column:
    """The row's fields as a JSON object, nulls included."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}).alias("payload_json")


def owner_feed_rows(live: DataFrame, alerts: DataFrame) -> DataFrame:
    """Readings, health and alerts as ``(source, seq, user_id, kind, ts, payload_json)``."""
    live_part = live.select(F.lit("raw").alias("source"), "seq", "user_id", "kind", "ts", _as_json(LV.LIVE_FEED_COLUMNS))
    alerts = alerts.withColumn("kind", F.lit("alert"))
    alert_part = alerts.select(
        F.lit("alert").alias("source"), "seq", "user_id", "kind", "ts", _as_json([*D.ALERT_COLUMNS, "user_id", "kind"])
    )
    return live_part.unionByName(alert_part)


def owner_feed(spark: SparkSession, folder: str) -> DataFrame:
    rows = owner_feed_rows(live_feed(spark, folder), owned_alerts(spark, folder))
    path = f"{run_dir(spark, 'owner_feed')}/feed"
    write_owner_feed(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
