"""Everything that landed device messages need, from one pass over their payloads.

Messages are parsed once and kept with what every branch reads in them.  Four tables grow from that: the
series, the owners' feed, each device's health and the quarantine.  Each takes a row once, so running the
job again, over the same messages or with later ones, adds only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date
from sensorlake.operators import decode as D
from sensorlake.operators import enrich as E
from sensorlake.operators import health as H
from sensorlake.operators import latest as L
from sensorlake.operators import live as LV
from sensorlake.session import run_dir
from sensorlake.sources.series import append_series
from sensorlake.sources.sinks import BY_OWNER, append_new, write_quarantine
from sensorlake.sources.snapshots import write_and_read
from sensorlake.sources.tables import dealt_messages

HEALTH_SCHEMA = (
    "device_id bigint, user_id bigint, device_name string, seq bigint, ts timestamp, score int, state string, "
    "reasons array<string>, ip_address string, day date"
)


def land_messages(raw: DataFrame, devices: DataFrame, sensors: DataFrame, path: str) -> DataFrame:
    """Brings the tables ``series``, ``feed``, ``health`` and ``quarantine`` under ``path`` up to date.

    Returns the account of ``raw``, one row per UTC date of arrival: how many messages landed, were stored
    as points, were heartbeats in the feed, could be scored by a model, and were lost to all three.
    """
    spark = raw.sparkSession
    branches = D.read_branches(dealt_messages(raw), *D.BRANCHES)
    read = write_and_read(spark, branches, run_dir(spark, "read_messages"))
    by_name = E.device_by_name(devices)
    points = read.where(D.kept("storage")).select("seq", "storage.*")
    append_series(E.join_registry(points, by_name, "device_name").withColumn("event_date", utc_date(F.col("ts"))), f"{path}/series")
    feed = LV.events_of(read, by_name, E.device_sensor_lists(sensors)).withColumn("arrival_date", utc_date(F.col("ingest_ts")))
    append_new(feed.drop("ingest_ts"), f"{path}/feed", ["arrival_date", "seq"], ["arrival_date"], BY_OWNER)
    beats = H.score_health(E.join_registry(read.where(D.kept("health")).select("seq", "health.*"), by_name, "device_name"))
    newest = L.latest_health(beats).withColumn("day", utc_date(F.col("ts")))
    append_new(newest, f"{path}/health", ["day", "device_id", "seq"], ["day"])
    write_quarantine(D.rejects_of(read, by_name.select("device_name")), f"{path}/quarantine")
    return account(read, by_name)


def device_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Each device's latest health among all messages landed under ``path``."""
    return L.latest_health(spark.read.schema(HEALTH_SCHEMA).parquet(f"{path}/health"))


def account(read: DataFrame, by_name: DataFrame) -> DataFrame:
    """Per date of arrival, what became of the messages of :func:`decode.read_branches`."""
    name = F.coalesce("storage.device_name", "health.device_name")
    known = by_name.select("device_name", F.lit(True).alias("known"))
    owned = read.withColumn("device_name", name).join(known, "device_name", "left")
    registered = F.col("known").isNotNull()
    fates = owned.select(
        utc_date(F.col("ingest_ts")).alias("day"),
        (registered & D.kept("storage")).alias("stored"),
        (registered & D.kept("health")).alias("health"),
        (F.col("scoring").isNotNull() & F.col("scoring.reason").isNull()).alias("scorable"),
    )
    lost = ~(F.col("stored") | F.col("health") | F.col("scorable"))
    return fates.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_landed"), *[F.count_if(F.col(c)).alias(f"n_{c}") for c in ("stored", "health", "scorable")],
        F.count_if(lost).alias("n_lost"),
    )
