"""Table snapshots: registry jobs write a new version of a table instead of updating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` and returns the stored rows, which also cuts the lineage."""
    write_snapshot(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)
