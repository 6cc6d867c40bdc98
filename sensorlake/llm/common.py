"""Helpers the corpus operators share: batch UDF plumbing, stored tables, running totals."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sensorlake.session import run_dir
from sensorlake.sources.snapshots import write_and_read
from sensorlake.sources.tables import table_path

#: Input handled at once in a Python worker; lists of words take many times their text's memory.
SLICE_BYTES = 2 << 20


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back: computed once, and safe
    from lost executors."""
    return write_and_read(df.sparkSession, df, run_dir(df.sparkSession, name))


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in halves of halves, until each part is small or a single row."""
    if batch.num_rows > 1 and batch.nbytes > most:
        middle = batch.num_rows // 2
        yield from slices(batch.slice(0, middle), most)
        yield from slices(batch.slice(middle), most)
    elif batch.num_rows:
        yield batch


def map_columns(
    df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str | T.StructType, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Applies ``fn`` to slices of ``df`` of about ``slice_bytes``; it returns the output columns by name."""
    out_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, slice_bytes):
                cols = fn(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[f.name], type=f.type) for f in out_schema], schema=out_schema
                )

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``df`` with the columns that ``fn`` returns for each Arrow batch; like ``withColumns``, they
    replace columns of the same name."""
    new = T.StructType.fromDDL(schema)
    kept = [f for f in df.schema.fields if f.name not in new.names]

    def both(batch: pa.RecordBatch) -> dict:
        return {**{f.name: batch[f.name] for f in kept}, **fn(batch)}

    return map_columns(df, both, T.StructType([*kept, *new.fields]))


def _arrow_schema(schema: str | T.StructType) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def in_order(df: DataFrame, *order: str, within: list[str] | None = None) -> DataFrame:
    """``df`` range-partitioned by ``order`` and sorted by it and ``within``, with each row's place.

    Adds ``part`` (number of the range) and ``pos`` (place in it, from 0).  Store the result before
    using it twice: places belong to one run.  No row passes through a single task: a range holds
    about an equal share of the rows, also where one leading key is frequent, as long as the later
    ones tell its rows apart.  Spark samples ``df`` for the borders first, so give it what is cheap
    to compute, and keep wide columns out of ``order``.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order, *(within or []))
    return ranged.withColumn("_place", F.monotonically_increasing_id()).withColumns(
        {"part": F.shiftright("_place", 33).cast("int"), "pos": F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))}
    ).drop("_place")


def part_offsets(placed: DataFrame, amount: str = "count(1)") -> DataFrame:
    """Per ``part`` of :func:`in_order`, ``before``: the total of ``amount`` in earlier parts,
    and ``overall``, the total of all.  One row per part, so the window below is small."""
    totals = placed.groupBy("part").agg(F.expr(amount).alias("amount"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return totals.select(
        "part",
        F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before"),
        F.sum("amount").over(everything).alias("overall"),
    )
