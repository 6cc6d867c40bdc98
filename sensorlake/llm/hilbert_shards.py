"""Shards of near-equal row counts along a Hilbert curve over several metadata columns.

Rows that are close in every chosen column come to lie in the same shard, so the minimum and
maximum values of each column in a shard's files are narrow and filters on any of them skip
most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import in_order, part_offsets, read_columns, stored

N_SHARDS = 40
BITS = 4


def with_text_rank(df: DataFrame, column: str, out: str) -> DataFrame:
    """Adds ``out``: the place of the whole text of ``column`` among its distinct values; null counts as empty."""
    value = F.coalesce(F.col(column), F.lit(""))
    placed = stored(in_order(df.select(value.alias("_value")).distinct(), "_value"), "text_order")
    ranks = placed.join(part_offsets(placed), "part").select("_value", (F.col("before") + F.col("pos")).alias(out))
    return df.withColumn("_value", value).join(ranks, "_value").drop("_value")


def quantised(df: DataFrame, dims: dict[str, Column], bits: int) -> DataFrame:
    """Adds one column per dimension: its quantile among ``2**bits``, by borders of near-equal depth.

    The borders (``2**bits - 1`` numbers per dimension) come from one aggregate over all rows.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    borders = df.agg(*(F.percentile_approx(c, shares, 1000).alias(name) for name, c in dims.items())).first()
    return df.withColumns({
        name: sum((F.when(c > F.lit(b), 1).otherwise(0) for b in sorted(set(borders[name] or []))), F.lit(0)).cast("long")
        for name, c in dims.items()
    })


def hilbert_index(df: DataFrame, axes: list[str], bits: int, out: str) -> DataFrame:
    """Adds ``out``: the place on the Hilbert curve of the cell that ``axes`` (0 to ``2**bits - 1``) name.

    Works on whole coordinates, from the highest bit down: each step reflects or swaps the
    lower bits so that neighbouring cells get neighbouring numbers, then the bits of all axes
    are interleaved.
    """
    def x(i: int) -> Column:
        return F.col(axes[i])

    for bit in range(bits - 1, 0, -1):
        low = F.lit((1 << bit) - 1).cast("long")
        for i in range(len(axes)):
            is_set = F.getbit(x(i), F.lit(bit)) == 1
            if i == 0:
                df = df.withColumn(axes[0], F.when(is_set, x(0).bitwiseXOR(low)).otherwise(x(0)))
            else:
                swap = x(0).bitwiseXOR(x(i)).bitwiseAND(low)
                df = df.withColumns({
                    axes[0]: F.when(is_set, x(0).bitwiseXOR(low)).otherwise(x(0).bitwiseXOR(swap)),
                    axes[i]: F.when(is_set, x(i)).otherwise(x(i).bitwiseXOR(swap)),
                })
    for i in range(1, len(axes)):
        df = df.withColumn(axes[i], x(i).bitwiseXOR(x(i - 1)))
    flips = F.lit(0).cast("long")
    for bit in range(1, bits):
        flips = flips.bitwiseXOR(F.when(F.getbit(x(-1), F.lit(bit)) == 1, F.lit((1 << bit) - 1)).otherwise(F.lit(0)).cast("long"))
    df = df.withColumn("_flips", flips)
    index = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for a in axes:
            index = index * 2 + F.getbit(F.col(a).bitwiseXOR(F.col("_flips")), F.lit(bit))
    return df.withColumn(out, index).drop("_flips")


def assign_shards(
    rows: DataFrame, dims: dict[str, Column], tie_breakers: list[str], n_shards: int = N_SHARDS, bits: int = BITS
) -> DataFrame:
    """Adds ``curve_index``, ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shards are runs of the curve order; their row counts differ by one at most, also where one
    cell holds most rows, since ``tie_breakers`` order the rows of a cell and a run may end
    inside it.  Rows equal in every tie breaker take their places in any order.  Nulls in a
    dimension count as its lowest value.  An empty table stays empty; with fewer rows than
    shards some shards stay empty.  ``rows`` should hold keys and metadata only: it is sorted.
    """
    axes = {f"_axis{i}": c for i, c in enumerate(dims.values())}
    curve = hilbert_index(quantised(rows, axes, bits), list(axes), bits, "curve_index").drop(*axes)
    placed = stored(in_order(curve, "curve_index", *tie_breakers), "hilbert_order")
    rank = F.col("before") + F.col("pos")
    # shard s takes the ranks from ceil(s * n / k) up to ceil((s + 1) * n / k)
    first = F.expr(f"(shard * overall + {n_shards - 1}) div {n_shards}")
    return (
        placed.join(part_offsets(placed), "part")
        .withColumn("_rank", rank)
        .withColumn("shard", F.expr(f"_rank * {n_shards} div overall").cast("int"))
        .withColumn("slot", F.col("_rank") - first)
        .drop("part", "pos", "before", "overall", "_rank")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of forty shards holds each document, and where: shards follow source, language and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_columns(spark, folder, "documents", "doc_id", "text", "lang", "source").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        "source", "lang",
    )
    for name in ("source", "lang"):
        rows = with_text_rank(rows, name, f"{name}_rank").drop(name)
    dims = {"source": F.col("source_rank"), "lang": F.col("lang_rank"), "size": F.col("size")}
    return assign_shards(rows, dims, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )
