"""Forecast of silent days: the risk, known before a day begins, that a device sends nothing on it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date

#: Upper ends, in days since the last active day, of the groups that share what they learn.
GAPS = [1, 2, 3, 5, 8, 14]
#: Groups by share of silent days so far.
SHARES = 5
#: How many days of its own a group, and a device, weighs as much as what is known more broadly.
GROUP_WEIGHT = 20.0
DEVICE_WEIGHT = 2.0


def outage_risk(
    devices: DataFrame, readings: DataFrame, first_day: datetime.date | None, last_day: datetime.date | None
) -> DataFrame:
    """Per device and day after the first: ``risk`` of silence and whether it ``was_silent``.

    ``readings`` has ``device_id, ts, ingest_ts``.  A forecast knows the messages that had arrived when its
    day began: an active day counts from the later of its end and the midnight after its first message
    arrived.  Devices are grouped by the days since their last active one and their share of silent
    days; the risk is the share of silence that followed in the same group on all earlier days, drawn towards
    the device's own share, and that towards the fleet's, as long as there is little to go by.
    No rows without a first day.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    day = F.col("day")
    active = readings.groupBy("device_id", utc_date(F.col("ts")).alias("day")).agg(
        F.min(utc_date(F.col("ingest_ts"))).alias("arrived")
    ).withColumn("known", F.greatest(F.date_add("day", 1), F.date_add("arrived", 1)))
    calendar = devices.select("device_id").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    learned = active.where(day.between(first, last)).groupBy("device_id", F.col("known").alias("day")).agg(
        F.count(F.lit(1)).alias("n_learned"), F.max("day").alias("latest")
    )
    so_far = Window.partitionBy("device_id").orderBy("day")
    past = calendar.join(active.select("device_id", "day", "known"), ["device_id", "day"], "left").join(
        learned, ["device_id", "day"], "left"
    ).select(
        "device_id", "day", "known", F.datediff("day", first).alias("n_days"),
        F.coalesce(F.sum("n_learned").over(so_far), F.lit(0)).alias("n_active"),
        F.datediff("day", F.max("latest").over(so_far)).alias("gap"),
    )
    silent_share = 1 - F.col("n_active") / F.greatest("n_days", F.lit(1))
    gap_group = sum((F.coalesce(F.col("gap") > g, F.lit(True)).cast("int") for g in GAPS), F.lit(0))
    grouped = past.withColumn("kind", gap_group * (SHARES + 1) + F.floor(silent_share * SHARES).cast("int"))

    # what is known of each group when a day begins: its earlier rows, and those that turned out active
    known_rows = grouped.select("kind", F.date_add("day", 1).alias("day"), F.lit(1).alias("rows"), F.lit(0).alias("active")).unionByName(
        grouped.where("known is not null").select("kind", F.col("known").alias("day"), F.lit(0).alias("rows"), F.lit(1).alias("active"))
    ).groupBy("kind", "day").agg(F.sum("rows").alias("rows"), F.sum("active").alias("active"))
    kinds = known_rows.select("kind").distinct()
    days = kinds.withColumn("day", F.explode(F.sequence(first, last)))
    earlier = Window.partitionBy("kind").orderBy("day")
    by_kind = days.join(known_rows, ["kind", "day"], "left").select(
        "kind", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("rows", "active")]
    )
    fleet = by_kind.groupBy("day").agg((1 - F.sum("active") / F.greatest(F.sum("rows"), F.lit(1))).alias("fleet_share"))
    known = grouped.where(day > first).join(by_kind, ["kind", "day"]).join(fleet, "day")
    own = (F.col("n_days") - F.col("n_active") + DEVICE_WEIGHT * F.col("fleet_share")) / (F.col("n_days") + DEVICE_WEIGHT)
    risk = (F.col("rows") - F.col("active") + GROUP_WEIGHT * own) / (F.col("rows") + GROUP_WEIGHT)
    return known.select("device_id", "day", risk.alias("risk"), F.col("known").isNull().alias("was_silent"))
