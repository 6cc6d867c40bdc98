"""Sinks: tables that take each row once, the per-owner feed, alert messages and the quarantine.

Feeds are clustered by owner: rows are dealt to files in ranges of owner and time, so an owner's
events lie in few files and readers skip the others by their statistics.  A busy owner's range is
split over several files, where a hash of the owner would put it in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_text

#: Rows of one owner lie together, in the order of time; ``seq`` lets equal times be split as well.
BY_OWNER = ["user_id", "ts", "seq"]


def write_owner_feed(rows: DataFrame, path: str, mode: str = "append") -> None:
    rows.repartitionByRange(*BY_OWNER).sortWithinPartitions(*BY_OWNER).write.mode(mode).parquet(path)


def alert_message_json(alerts: DataFrame) -> Column:
    """Alert as a JSON object with camelCase keys, nulls written as JSON null."""
    fields = F.struct(
        F.col("device_name").alias("deviceName"),
        F.col("sensor_type").alias("sensorType"),
        F.col("sensor_id").alias("sensorId"),
        F.col("sensor_name").alias("sensorName"),
        F.col("value").alias("value"),
        F.col("threshold").alias("threshold"),
        F.col("severity").alias("severity"),
        F.col("title").alias("title"),
        F.col("message").alias("message"),
        F.col("ip_address").alias("ipAddress"),
        utc_text(F.col("ts")).alias("timestamp"),
    )
    return F.to_json(fields, {"ignoreNullFields": "false"})


def publish_alerts(alerts: DataFrame) -> DataFrame:
    """``(seq, message_json)`` per alert, ready for a durable append."""
    return alerts.select("seq", alert_message_json(alerts).alias("message_json"))


def append_messages(messages: DataFrame, path: str) -> None:
    """Durable append of JSON messages as text files (one message per line)."""
    messages.select("message_json").write.mode("append").text(path)


def append_new(rows: DataFrame, path: str, keys: list[str], partition_by: list[str], order: list[str] | None = None) -> None:
    """Appends the rows whose ``keys`` the table at ``path`` lacks, each key once.

    Landing the same input again, or re-running a micro-batch, therefore changes nothing, however
    late it comes.  The first column of ``partition_by`` is a date that depends on the keys: only the
    dates that ``rows`` touch are searched, however long the table's history is.  Files hold ranges of
    ``order`` (the keys by default) within a partition.  One writer at a time.  Read the table with its
    schema: it may be empty.
    """
    order = [*partition_by, *(c for c in order or keys if c not in partition_by)]
    rows = rows.dropDuplicates(keys).persist()
    try:
        rows.limit(0).write.mode("append").partitionBy(*partition_by).parquet(path)  # the first write starts the table
        day = partition_by[0]
        days = [r[0] for r in rows.select(day).distinct().collect()]  # a few dates
        known = F.col(day).isin([d for d in days if d is not None])
        table = rows.sparkSession.read.schema(rows.schema).parquet(path).where(known | F.col(day).isNull() if None in days else known)
        stored = table.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
        new = rows.join(stored, same, "left_anti").select(*rows.columns)
        new.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy(*partition_by).parquet(path)
    finally:
        rows.unpersist()


QUARANTINE_KEYS = ["arrival_date", "source", "branch", "seq"]
QUARANTINE_PARTITIONS = ["arrival_date", "source", "branch"]


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Adds dropped messages to the quarantine table, each once per branch."""
    append_new(rejects, path, QUARANTINE_KEYS, QUARANTINE_PARTITIONS)
