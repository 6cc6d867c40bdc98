"""Removal of lines that many sites share (licences, notices, quoted passages).

The number of distinct sites of each line comes from HyperLogLog sketches that merge in the
aggregation, so a line on a billion pages costs a few bytes per partition.  A sketch is an
estimate; lines near the threshold therefore get an exact distinct count before anything is
removed.  The first document (lowest id) that has a line keeps it, so no text is lost whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_columns, stored

MIN_SITES = 3
#: Lines of fewer words meet by chance, so they count as shared from ``SHORT_FACTOR`` times as many sites on.
MIN_WORDS = 5
SHORT_FACTOR = 4
#: Lines of more words don't meet by chance, so two sites are enough.
LONG_WORDS = 50
SKETCH_BITS = 10


def boilerplate(lines: DataFrame, min_sites: int | Column = MIN_SITES, bits: int = SKETCH_BITS) -> DataFrame:
    """``line_hash`` and ``first_id`` of the lines of ``lines(line_hash, site, doc_id)`` that occur
    on at least ``min_sites`` sites, a number or a column that is equal in all rows of a line.
    A null site counts for nothing."""
    least = min_sites if isinstance(min_sites, Column) else F.lit(min_sites)
    # four standard errors of the sketch, and one site at least
    margin = F.greatest(F.lit(1.0), F.lit(4 * 1.04 / 2 ** (bits / 2)) * F.col("least"))
    spread = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(bits))).alias("sites"), F.min("doc_id").alias("first_id"),
        F.max(least).alias("least"),
    ).where(F.col("sites") >= F.col("least") - margin)
    spread = stored(spread.where(F.col("sites") > 1), "line_spread")
    near = spread.where(F.col("sites") <= F.col("least") + margin)
    exact = (
        lines.join(near.select("line_hash"), "line_hash", "left_semi").select("line_hash", "site").distinct()
        .groupBy("line_hash").agg(F.count("site").alias("exact_sites"))
    )
    return (
        spread.where(F.col("sites") > F.col("least") + margin).select("line_hash", "first_id")
        .unionByName(near.join(exact, "line_hash").where("exact_sites >= least").select("line_hash", "first_id"))
    )


def remove_shared_lines(
    docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with the lines cut from ``text`` that occur on ``min_sites`` sites or more.

    Adds ``removed_lines``.  Lines compare without outer white space; those of fewer than
    ``min_words`` words need ``SHORT_FACTOR`` times as many sites, since short lines meet by
    chance, and those of more than ``LONG_WORDS`` words need two sites only.  A document with the lowest
    ``doc_id`` among those that have a line keeps it.  A null text stays null, and a text whose
    lines all go becomes empty.  Repeated rows are treated alike; other columns are kept.
    """
    keyed = docs.withColumns({
        "_row_key": F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", "doc_id").alias("b")),
    })
    each = keyed.select(
        "_row_key", "doc_id", F.col(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "line")
    ).withColumn("line", F.btrim("line", F.lit(" \t\r\f\x0b")))
    n_words = F.regexp_count("line", F.lit(r"[^ \t\r\f\x0B]+"))
    least = (
        F.when(n_words < min_words, SHORT_FACTOR * min_sites).when(n_words > LONG_WORDS, min(2, min_sites)).otherwise(min_sites)
    )
    lines = stored(each.where("line <> ''").select(
        "_row_key", "doc_id", "site", "place", F.xxhash64("line").alias("line_hash"), least.alias("min_sites")
    ), "lines")
    common = boilerplate(lines.select("line_hash", "site", "doc_id", "min_sites"), F.col("min_sites"))
    cut = (
        lines.join(common, "line_hash").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("_row_key").agg(F.collect_set("place").alias("_cut"))
    )
    split = keyed.join(cut, "_row_key", "left").withColumn("_lines", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_cut"))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    )
    return split.withColumns(
        {"text": text, "removed_lines": F.coalesce(F.size("_cut"), F.lit(0))}
    ).drop("_row_key", "_cut", "_lines")


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that several sources share: three, more for short lines, two for long ones."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "source")
    return remove_shared_lines(docs).select("doc_id", "text", "removed_lines")
