"""The stored time series: append-only points with their write order ``seq``.

A point is ``(user_id, device_name, sensor_type, ts)``; a later write of the same point
replaces the earlier one.  Writers append, readers resolve the last write per point
(``max_by(value, seq)``, a partial aggregate), and ``compact_series`` rewrites the date
partitions so each point is stored once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.times import utc_date
from sensorlake.sources.sinks import append_new

POINT_KEY = ["user_id", "device_name", "sensor_type", "ts"]
SERIES_COLUMNS = ["user_id", "device_name", "sensor_type", "ts", "value", "event_date", "seq"]


def _parse_as_of(as_of: str | datetime) -> datetime:
    if isinstance(as_of, datetime):
        return as_of
    return datetime.fromisoformat(as_of.replace("Z", "+00:00"))


def _lookback(lookback: str | timedelta) -> timedelta:
    if isinstance(lookback, timedelta):
        return lookback
    amount, unit = lookback.split()
    unit = unit.rstrip("s")
    return timedelta(**{f"{unit}s": float(amount)})


def window_bounds(as_of: str | datetime, lookback: str | timedelta) -> tuple[datetime, datetime]:
    end = _parse_as_of(as_of)
    return end - _lookback(lookback), end


def last_writes(series: DataFrame) -> DataFrame:
    """One row per point: the row with the highest seq (NaN values kept)."""
    last = F.max_by(F.struct("value", "event_date", "seq"), F.col("seq"))
    return series.groupBy(*POINT_KEY).agg(last.alias("_w")).select(*POINT_KEY, "_w.value", "_w.event_date", "_w.seq")


def scan_history(
    series: DataFrame,
    as_of: str | datetime,
    lookback: str | timedelta = "7 days",
    devices: DataFrame | None = None,
) -> DataFrame:
    """Last-write view of the points with ``as_of - lookback <= ts < as_of``, numbers only.

    The date filter on ``event_date`` lets the scan prune partitions; the ``ts`` filter is
    the exact half-open window.  ``devices`` (a ``device_name`` column) limits the scan.
    """
    start, end = window_bounds(as_of, lookback)
    rows = series.where(
        (F.col("event_date") >= F.lit(start.date())) & (F.col("event_date") <= F.lit(end.date()))
        & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    )
    if devices is not None:
        rows = rows.join(devices.select("device_name").distinct(), "device_name", "left_semi")
    last = rows.groupBy(*POINT_KEY).agg(F.max_by("value", "seq").alias("value"))
    return last.where(F.col("value").isNotNull() & ~F.isnan("value"))


def compact_series(series: DataFrame) -> DataFrame:
    """Each point once, with its last write; ``event_date`` recomputed from ``ts``."""
    return last_writes(series).withColumn("event_date", utc_date(F.col("ts"))).select(*SERIES_COLUMNS)


def append_series(points: DataFrame, path: str) -> None:
    """Adds points to the stored series; those stored already (by ``seq``) are left out, so any
    number of landings may hold points of one date, and repeating a landing changes nothing."""
    append_new(points.select(*SERIES_COLUMNS), path, ["event_date", "seq"], ["event_date"], order=["device_name", "ts", "seq"])


def replace_series(points: DataFrame, path: str) -> None:
    """Rewrites the dates that occur in ``points``, which must hold all that should stay of them."""
    writer = points.select(*SERIES_COLUMNS).write.partitionBy("event_date")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SERIES).parquet(path)
