"""Streaming jobs over a folder of tables, run to completion with an ``availableNow``
trigger, and the batch feed-silence jobs.

Each run checkpoints under its own run folder; restarting a query on the same checkpoint
(after more files land) continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import decode as D
from sensorlake.operators import enrich as E
from sensorlake.operators import feed as FD
from sensorlake.operators import latest as L
from sensorlake.operators import sessions as SS
from sensorlake.operators import views as V
from sensorlake.operators.live import LIVE_FEED_COLUMNS
from sensorlake.plans.anomaly import INGEST_COLUMNS, stored_models
from sensorlake.plans.views import owned_state
from sensorlake.session import run_dir
from sensorlake.sources import series as S
from sensorlake.sources import tables
from sensorlake.streaming import jobs as T
from sensorlake.streaming import state as ST

FEED_GAP = "10 seconds"
FEED_BUCKET = "1 hour"
DEVICE_GAP = "6 hours"
DEVICE_BUCKET = "1 day"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "ingest_stream")
    raw = T.stream_table(spark, folder, "raw_messages")
    for q in T.ingest_stream(raw, _t(spark, folder, "devices"), f"{root}/series", f"{root}/quarantine", f"{root}/checkpoint"):
        T.run(q)
    return S.read_series(spark, f"{root}/series").select(*INGEST_COLUMNS)


def latest_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "latest_health_stream")
    beats = T.scored_beats(T.stream_table(spark, folder, "raw_messages"), _t(spark, folder, "devices"))
    T.run(ST.keep_state(beats, f"{root}/state", f"{root}/checkpoint", L.latest_health))
    return ST.read_state(spark, f"{root}/state", L.latest_health)


def recent_readings(feed: DataFrame) -> DataFrame:
    """The flattened readings that decide each sensor's latest value and history."""
    return V.sensor_state_rows(feed, first=False)


def sensor_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's state, kept while messages arrive; its device is looked up when the state is read."""
    root = run_dir(spark, "sensor_state_stream")
    raw = T.stream_table(spark, folder, "raw_messages")
    T.run(T.write_rejects(FD.too_deep(raw), f"{root}/quarantine", f"{root}/quarantine_checkpoint"))
    feed = FD.flatten_readings(D.with_route(D.parse_objects(raw)))
    T.run(ST.keep_state(feed, f"{root}/state", f"{root}/checkpoint", recent_readings))
    state = V.sensor_state(ST.stored_rows(spark, f"{root}/state"), first=False)
    return owned_state(state, V.alias_winners(_t(spark, folder, "devices"), _t(spark, folder, "sensors")))


def alert_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "alert_feed_stream")
    alerts = T.owned_alerts(T.stream_table(spark, folder, "alert_messages"), _t(spark, folder, "devices"))
    T.run(ST.keep_state(alerts, f"{root}/state", f"{root}/checkpoint", V.alert_feed_rows))
    return V.alert_feed(ST.read_state(spark, f"{root}/state", V.alert_feed_rows))


def live_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The owners' live feed, stored as messages arrive and read back."""
    root = run_dir(spark, "live_feed_stream")
    raw = T.stream_table(spark, folder, "raw_messages")
    rows = T.live_rows(raw, _t(spark, folder, "devices"), _t(spark, folder, "sensors"))
    T.run(T.live_stream(rows, f"{root}/feed", f"{root}/checkpoint"))
    return spark.read.schema(rows.schema).parquet(f"{root}/feed").select(*LIVE_FEED_COLUMNS)


ANOMALY_COLUMNS = ["seq", "user_id", "device_name", "sensor_type", "value", "threshold", "severity", "title", "message", "ts"]
ANOMALY_SCHEMA = (
    "seq bigint, user_id bigint, device_name string, sensor_type string, value double, threshold double, severity string, "
    "title string, message string, ts timestamp"
)


def anomaly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the landed feed against models trained once from the stored series.

    Alerts (with their JSON message) and the scoring branch's quarantine are written under the
    run folder by one checkpointed query; the alerts are returned.
    """
    root = run_dir(spark, "anomaly_stream")
    raw = T.stream_table(spark, folder, "raw_messages")
    T.run(T.store_alerts(raw, stored_models(spark, folder), _t(spark, folder, "devices"), [*ANOMALY_COLUMNS, "message_json"], root, f"{root}/checkpoint"))
    return spark.read.schema(ANOMALY_SCHEMA).parquet(f"{root}/alerts")


# ---------------------------------------------------------------- silence


def owned_readings(spark: SparkSession, folder: str) -> DataFrame:
    readings = D.decode_readings(_t(spark, folder, "raw_messages"), distinct=True)
    return E.attach_device(readings, _t(spark, folder, "devices"))


def feed_silence(spark: SparkSession, folder: str) -> DataFrame:
    readings = owned_readings(spark, folder).where(F.col("user_id").isNotNull())
    return SS.feed_sessions(readings, ["user_id"], FEED_GAP, FEED_BUCKET)


def sessions_so_far(rows: DataFrame) -> DataFrame:
    """Bucket sessions of the owners' feeds, from new readings or from such sessions themselves."""
    pieces = SS.reading_pieces(rows, ["user_id"], FEED_BUCKET) if "ts" in rows.columns else rows
    return SS.bucket_sessions(pieces, ["user_id"], FEED_GAP)


def feed_silence_stream(spark: SparkSession, folder: str) -> DataFrame:
    """When each owner's feed went silent, kept while messages arrive; late readings correct it."""
    root = run_dir(spark, "feed_silence_stream")
    readings = T.owned_reading_times(T.stream_table(spark, folder, "raw_messages"), _t(spark, folder, "devices"))
    T.run(ST.keep_state(readings, f"{root}/state", f"{root}/checkpoint", sessions_so_far, once=T.ARRIVAL_KEYS))
    return SS.join_buckets(ST.read_state(spark, f"{root}/state", sessions_so_far), ["user_id"], FEED_GAP)


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    return SS.feed_sessions(owned_readings(spark, folder), ["device_id"], DEVICE_GAP, DEVICE_BUCKET)
