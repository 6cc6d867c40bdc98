"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's lowest node) for each node of ``edges(u, v)`` but the roots.

    Alternates two steps until nothing changes: every node links its higher neighbours to its
    lowest one, then its lower neighbours likewise.  Each keeps the components and the number
    of edges in bounds; the result is a star around each root.  Rounds are stored tables, so the
    plan doesn't grow and a lost executor costs one round at most.
    """
    edges = stored(edges.where("u <> v").distinct(), "component_edges")
    seen = None
    while (state := edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()) != seen:
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")
        ).select("e.*")
        edges = stored(small.where("u <> v").distinct(), "component_edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
