"""Sessions of a feed and the moment each went silent, split so no key lands in one task.

A new session starts when a reading is more than ``gap`` after the previous one of the
same key (exactly ``gap`` apart stays in the session); it went silent at its last reading
plus ``gap``.

A plain window over each key would sort a hot owner's whole history in one task.  Instead
readings are sessionised inside fixed time buckets per key, in parallel (:func:`bucket_sessions`).
Only the first and last session of each bucket can continue into a neighbouring bucket, so just
those (two per key and bucket) are joined in a second, small pass (:func:`join_buckets`).

Bucket sessions can be merged with later ones: a late reading lengthens a session, joins two or
opens one of its own, whatever the order in which readings arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "1 day"


def _micros(interval: str) -> int:
    amount, unit = interval.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(amount) * factor) * 1_000_000


def _joined(pieces: DataFrame, within: list[str], gap: str) -> DataFrame:
    """``pieces(within..., first, last, n)`` with those at most ``gap`` apart joined into one."""
    by_start = Window.partitionBy(*within).orderBy("first", "last")
    reach = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("first") - reach > _micros(gap)), 1).otherwise(0)
    numbered = pieces.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*within, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    ).drop("_session")


def reading_pieces(readings: DataFrame, keys: list[str], bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Each reading as a session of its own: ``(keys..., bucket, first, last, n)``, times in microseconds."""
    t = F.unix_micros("ts")
    return readings.select(
        *keys, F.floor(t / F.lit(_micros(bucket))).alias("bucket"), t.alias("first"), t.alias("last"), F.lit(1).cast("long").alias("n")
    )


def bucket_sessions(pieces: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """The sessions inside each bucket; readings and sessions of earlier calls can be mixed."""
    return _joined(pieces, [*keys, "bucket"], gap)


def join_buckets(sessions: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """``(keys..., session_start, last_ts, n_readings, silent_at)`` per session, across buckets."""
    in_bucket = Window.partitionBy(*keys, "bucket")
    at_edge = (F.col("first") == F.min("first").over(in_bucket)) | (F.col("first") == F.max("first").over(in_bucket))
    marked = sessions.withColumn("_edge", at_edge)
    columns = [*keys, "first", "last", "n"]
    final = marked.where(~F.col("_edge")).select(*columns).unionByName(_joined(marked.where("_edge").select(*columns), keys, gap))
    return final.select(
        *keys,
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("last_ts"),
        F.col("n").alias("n_readings"),
        F.timestamp_micros(F.col("last") + F.lit(_micros(gap))).alias("silent_at"),
    )


def feed_sessions(readings: DataFrame, keys: list[str], gap: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """The sessions of each key's readings and the moment each went silent."""
    return join_buckets(bucket_sessions(reading_pieces(readings, keys, bucket), keys, gap), keys, gap)
