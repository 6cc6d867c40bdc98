"""Fleet reports: uptime, health trends, health behind alerts, unregistered senders and repeated alerts.

Each works on all devices at once.  Days are UTC dates.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.ranking import running_counts, value_counts
from sensorlake.functions.text import is_blank, key_text
from sensorlake.functions.times import DAY_MICROS, utc_date
from sensorlake.operators import decode as D
from sensorlake.operators import enrich as E


def device_uptime(
    devices: DataFrame, sessions: DataFrame, first_day: datetime.date | None, last_day: datetime.date | None
) -> DataFrame:
    """The share of each day on which a device was active, for every device and day.

    A device is active from a session's start until it went silent; ``sessions`` has ``device_id,
    session_start, silent_at``.  ``unreliable_rank`` puts the least active device first, and equally active
    ones share a place.
    """
    calendar = devices.select("device_id", F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    days = F.sequence(utc_date(F.col("session_start")), utc_date(F.col("silent_at")))
    cut = sessions.select("device_id", F.explode(days).alias("day"), F.unix_micros("session_start").alias("start"), F.unix_micros("silent_at").alias("end"))
    midnight = F.unix_date("day").cast("long") * DAY_MICROS
    active = cut.groupBy("device_id", "day").agg(
        F.sum(F.least("end", midnight + DAY_MICROS) - F.greatest("start", midnight)).alias("active")
    )
    of_device = Window.partitionBy("device_id")
    daily = calendar.join(active, ["device_id", "day"], "left").select(
        "device_id", "day", F.coalesce("active", F.lit(0)).alias("active")
    ).withColumns({"total": F.sum("active").over(of_device), "n_days": F.count(F.lit(1)).over(of_device)})
    totals = daily.groupBy("device_id").agg(F.first("total").alias("total"))
    places = running_counts(value_counts(totals, [], "total"), [], "total").select("total", (F.col("before") + 1).alias("unreliable_rank"))
    return daily.join(places, "total").select(
        "device_id", "day", (F.col("active") / DAY_MICROS).alias("share"),
        (F.col("total") / F.col("n_days") / DAY_MICROS).alias("mean_share"), "unreliable_rank",
    )


def health_trend(scored: DataFrame) -> DataFrame:
    """Per device and day of measurement: heartbeats, mean and lowest score, and how far the mean moved
    since the device's previous day.  ``scored`` holds each heartbeat once."""
    daily = scored.groupBy("device_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_heartbeats"), F.avg("score").alias("mean_score"), F.min("score").alias("min_score")
    )
    previous = F.lag("mean_score").over(Window.partitionBy("device_id").orderBy("day"))
    return daily.withColumn("change", F.col("mean_score") - previous)


def explain_alerts(alerts: DataFrame, scored: DataFrame, devices: DataFrame) -> DataFrame:
    """Each alert of a registered device with the device's last heartbeat measured up to then.

    ``scored`` has the scored heartbeats by ``device_name``.  Alerts and heartbeats meet within a device's
    day, so a busy device is dealt over many tasks; an alert before the day's first heartbeat takes the
    last one of the days before.
    """
    health = F.struct("ts", F.col("seq").alias("health_seq"), "score", "state", "reasons")
    beats = scored.select("device_name", "ts", utc_date(F.col("ts")).alias("day"), health.alias("health"))
    asked = E.attach_device(alerts.select("seq", "device_name", "ts", "severity"), devices).drop("user_id")
    asked = asked.withColumn("day", utc_date(F.col("ts")))
    up_to = Window.partitionBy("device_name", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = asked.unionByName(beats, allowMissingColumns=True).withColumn("of_day", F.max("health").over(up_to)).where("seq is not null")
    days = asked.select("device_name", "day").distinct().unionByName(
        beats.groupBy("device_name", "day").agg(F.max("health").alias("health")), allowMissingColumns=True
    ).groupBy("device_name", "day").agg(F.max("health").alias("health"))
    before = Window.partitionBy("device_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("device_name", "day", F.max("health").over(before).alias("earlier"))
    found = same_day.drop("health").join(earlier, ["device_name", "day"], "left").withColumn("health", F.coalesce("of_day", "earlier"))
    age = (F.unix_micros("ts") - F.unix_micros("health.ts")) / 1e6
    return found.select(
        "seq", "device_id", "device_name", "ts", "severity", "health.health_seq", age.alias("age_seconds"),
        "health.score", "health.state", "health.reasons",
    )


def unregistered_devices(raw: DataFrame, alert_raw: DataFrame, devices: DataFrame) -> DataFrame:
    """Names that send valid messages but aren't registered exactly so, with what they sent.

    ``similar_device_id`` is the lowest registered device whose name differs only in case or in white
    space around it: probably the one that was meant.
    """
    read = D.read_branches(raw, "storage", "health").where(D.kept("storage") | D.kept("health"))
    kind = F.when(D.kept("health"), F.lit("heartbeat")).otherwise(F.lit("reading"))
    name = F.when(D.kept("health"), F.col("health.device_name")).otherwise(F.col("storage.device_name"))
    messages = read.select("seq", "ingest_ts", kind.alias("kind"), name.alias("device_name")).unionByName(
        D.decode_alerts(alert_raw, distinct=False).select("seq", "ingest_ts", F.lit("alert").alias("kind"), "device_name")
    )
    unknown = messages.where(~is_blank(F.col("device_name"))).join(devices.select("device_name"), "device_name", "left_anti").distinct()
    sent = unknown.groupBy("device_name").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}s") for k in ("reading", "heartbeat", "alert")],
        F.min("ingest_ts").alias("first_arrival"), F.max("ingest_ts").alias("last_arrival"),
    )
    known = devices.groupBy(key_text(F.col("device_name")).alias("name_key")).agg(F.min("device_id").alias("similar_device_id"))
    return sent.withColumn("name_key", key_text(F.col("device_name"))).join(known, "name_key", "left").drop("name_key")


def alert_dedup_stats(alert_raw: DataFrame, devices: DataFrame) -> DataFrame:
    """Per owner: alerts landed, those that the alert feed drops as repeats, and those whose text had
    landed before under a lower arrival number."""
    decoded = D.with_alert(D.parse_feed(alert_raw)).where(F.col("reason").isNull())
    alerts = decoded.join(E.device_by_name(devices).select("device_name", "user_id"), "device_name").where(F.col("user_id").isNotNull())
    shown = F.struct("device_name", F.coalesce("sensor_id", F.lit("")), "title", "message", F.unix_millis("ts"))
    landed = alerts.select("user_id", "seq", F.sha2(F.to_json(shown), 256).alias("shown"), F.sha2("payload", 256).alias("text")).distinct()
    n = F.count(F.lit(1))
    return landed.groupBy("user_id").agg(
        n.alias("n_landed"), (n - F.count_distinct("shown")).alias("n_removed"), (n - F.count_distinct("text")).alias("n_resends")
    )
