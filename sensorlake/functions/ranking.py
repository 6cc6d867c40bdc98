"""Numbering, ranks and quantiles without a single task that sees all rows.

:func:`number_rows` numbers rows densely in the order of a unique long column.

A single global ``row_number()`` window pulls every row into one task.  Here rows are cut
into fixed-width ranges of the order column; each range is numbered by its own window, and
a running total of the per-range counts (one row per range, a small table) gives each
range its offset.  Ranges are derived from the value alone, so recomputing a lost
partition gives the same numbers.

:func:`running_counts` and :func:`quantiles` work on counted values, which Spark adds up before any
shuffle.  They range-partition the distinct values of each key, so a key of any size is dealt over
several tasks, and each range gets its offset from the ranges' totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import run_dir
from sensorlake.sources.snapshots import write_and_read

DEFAULT_RANGE_WIDTH = 1 << 20


def number_rows(df: DataFrame, order_col: str, name: str, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ascending ``order_col`` (which must be unique)."""
    bucketed = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(width)))
    counts = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return (
        bucketed.join(offsets, "_range")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_range", "_offset")
    )


def value_counts(rows: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``(keys..., value, n)``: how often each key has each value."""
    return rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def running_counts(counts: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``counts(keys..., value, n)`` with ``before``, how many rows of the key have a smaller value,
    and ``overall``, how many it has.  Keys may be null or empty."""
    spark = counts.sparkSession
    ranged = counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id())
    placed = write_and_read(spark, ranged, run_dir(spark, "ranges"))  # a row's range belongs to this one run
    totals = placed.groupBy(*keys, "_range").agg(F.sum("n").alias("_n"))
    up_to = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    offsets = totals.select(
        F.col("_range").alias("_of"), *[F.col(k).alias(f"_of_{k}") for k in keys],
        (F.sum("_n").over(up_to) - F.col("_n")).alias("_offset"), F.sum("_n").over(Window.partitionBy(*keys)).alias("overall"),
    )
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], F.col("_range") == F.col("_of"))
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(offsets, same).withColumn("before", F.col("_offset") + F.sum("n").over(inside) - F.col("n")).select(
        *counts.columns, "before", "overall"
    )


def quantiles(counts: DataFrame, keys: list[str], shares: Sequence[float], *more: Column, value: str = "value") -> DataFrame:
    """Per key the exact quantiles of its counted values, linearly interpolated, as an array.

    ``more`` holds further aggregates over ``value`` and ``n``."""
    v, before = F.col(value), F.col("before")

    def at(place: Column) -> Column:
        return F.max(F.when((before <= place) & (place < before + F.col("n")), v))

    def quantile(share: float) -> Column:
        place = (F.col("overall") - 1) * F.lit(share)
        part = F.max(place - F.floor(place))
        return at(F.floor(place)) * (1 - part) + at(F.ceil(place)) * part

    return running_counts(counts, keys, value).groupBy(*keys).agg(F.array(*map(quantile, shares)).alias("quantiles"), *more)
