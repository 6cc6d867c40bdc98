"""Readers for the stored tables, always with their declared schema.

``read_table`` checks the file's own schema first (a footer read, no data scan) and fails
on a missing or mistyped column instead of silently filling nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, not {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    if check:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Event tables whose rows are parsed or aggregated per row; ``seq`` is their copy key.
EVENT_TABLES = ("raw_messages", "alert_messages", "series")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables, read with its declared schema.

    Event tables are spread over the cluster when their files give fewer scan tasks than
    it has cores (see :func:`spread`).
    """
    df = read_table(spark, table_path(folder, name), schemas.TABLES[name])
    return spread(df, "seq") if name in EVENT_TABLES else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partitions ``df`` on ``key`` over the cluster's cores when its scan yields fewer
    tasks than that, and returns it unchanged otherwise.

    A Parquet file is split by row group, so a small table written as one row group is one
    scan task however many cores wait; the per-row JSON work after it would then run on a
    single core.  Large inputs already have many more splits than cores and keep their scan
    partitioning (no extra shuffle).  Hashing on the copy key ``seq`` also satisfies the
    distribution of a later de-duplication on ``seq``, so that step adds no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan partitioning
        return df
    return df.repartition(cores, key) if parts < cores else df


def read_registry(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Owners, devices and sensors with fixed schemas."""
    return {name: load(spark, folder, name) for name in ("app_users", "devices", "sensors")}


def registry_counts(registry: dict[str, DataFrame]) -> DataFrame:
    """Per registry table, rows loaded and distinct key values."""
    keys = {"app_users": "user_id", "devices": "device_id", "sensors": "sensor_id"}
    parts = [
        registry[name].agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col(key)).alias("n_keys"),
        )
        for name, key in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_telemetry(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed device messages ``(seq, ingest_ts, payload)`` with a fixed schema.

    ``fmt`` is any file format Spark reads with a schema (parquet, json, orc).  Streams read
    the same folder as new files land; ``max_files_per_trigger`` bounds each micro-batch.
    """
    schema = schemas.RAW_MESSAGES
    if not streaming:
        if fmt == "parquet":
            return read_table(spark, path, schema)
        return spark.read.schema(schema).format(fmt).load(path)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per ``seq``: rows landed twice whole count once."""
    return raw.dropDuplicates(["seq"])


#: Messages that one task compares with each other to find copies.
TASK_ROWS = 250_000


def dealt_messages(raw: DataFrame) -> DataFrame:
    """:func:`distinct_messages`, dealt by ``seq`` to as many tasks as their number asks for.

    So a task needs as much memory for a long feed as for a short one, and a busy device's messages are
    compared before they are brought together.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // TASK_ROWS))
    return distinct_messages(raw.repartition(tasks, "seq"))
