"""The live feed: every reading and heartbeat of a registered device as one row for its owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import decode as D
from sensorlake.operators import enrich as E
from sensorlake.operators import health as H
from sensorlake.sources.tables import dealt_messages

LIVE_FEED_COLUMNS = [
    "seq", "kind", "user_id", "device_id", "device_name", "ts", "sensor_id", "match_tier", "value", "score", "state",
]
HEALTH_FIELDS = [c for c in D.HEARTBEAT_COLUMNS if c not in ("seq", "device_name", "ts", "ip_address")]


def live_events(raw: DataFrame, by_name: DataFrame, sensor_lists: DataFrame) -> DataFrame:
    """Enriched readings and scored heartbeats, with ``ingest_ts``; each payload is parsed once.

    ``by_name`` and ``sensor_lists`` are ``device_by_name`` and ``device_sensor_lists`` of the
    registry.  A message that landed twice gives two equal rows.
    """
    return events_of(D.read_branches(raw, "storage", "health"), by_name, sensor_lists)


def events_of(read: DataFrame, by_name: DataFrame, sensor_lists: DataFrame) -> DataFrame:
    """:func:`live_events` of messages that :func:`decode.read_branches` has read already."""
    is_beat = D.kept("health")
    events = read.where(D.kept("storage") | is_beat).select(
        "seq", "ingest_ts", F.when(is_beat, F.lit("health")).otherwise(F.lit("reading")).alias("kind"),
        *[F.when(is_beat, F.col(f"health.{c}")).otherwise(F.col(f"storage.{c}")).alias(c) for c in ("device_name", "ts")],
        "storage.sensor_type", "storage.value", *[f"health.{c}" for c in HEALTH_FIELDS],
    )
    owned = E.join_registry(events, by_name, "device_name")
    both = H.score_health(E.match_sensors_with_lists(owned, sensor_lists))

    def only(kind: str, *columns: str) -> list[Column]:
        return [F.when(F.col("kind") == kind, F.col(c)).alias(c) for c in columns]

    return both.select(
        "seq", "kind", "user_id", "device_id", "device_name", "ts", *only("reading", "sensor_id", "match_tier", "value"),
        *only("health", "score", "state"), "ingest_ts",
    )


def live_feed(raw: DataFrame, devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """The live feed of all landed messages, one row per message."""
    events = live_events(dealt_messages(raw), E.device_by_name(devices), E.device_sensor_lists(sensors))
    return events.select(*LIVE_FEED_COLUMNS)
