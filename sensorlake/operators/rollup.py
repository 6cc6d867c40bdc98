"""Hourly summaries of the stored series, corrected as points land.

The summary table is append-only.  When points land, the hours they touch are computed again from the
stored series, and each result is added with ``n_writes``, the number of writes it covers.  The series
only grows, so the row with the most writes is an hour's valid one.  Landing parts in any order gives
the same summaries, landing a part again adds nothing, and a job that stops half-way is mended by
running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date, utc_hour
from sensorlake.sources.series import POINT_KEY, append_series, read_series
from sensorlake.sources.sinks import append_new

HOUR_KEY = ["user_id", "device_name", "sensor_type", "hour"]
SUMMARY_COLUMNS = ["n_points", "min_value", "max_value", "mean_value", "last_value"]
ROLLUP_SCHEMA = (
    "user_id bigint, device_name string, sensor_type string, hour timestamp, n_points bigint, min_value double, "
    "max_value double, mean_value double, last_value double, n_writes bigint, day date"
)


def hourly_summaries(series: DataFrame) -> DataFrame:
    """Per owner, device, sensor type and UTC hour: count, range, mean and last of the values.

    Each point counts with its last write, and not at all if that is NaN or null.  An hour left with no
    point has ``n_points`` 0, so that it can replace an earlier summary.
    """
    last = series.groupBy(*POINT_KEY).agg(F.max_by("value", "seq").alias("value"), F.count(F.lit(1)).alias("writes"))
    value = F.when(~F.isnan("value"), F.col("value"))
    return last.groupBy("user_id", "device_name", "sensor_type", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(value).alias("n_points"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.max_by(value, F.when(value.isNotNull(), F.col("ts"))).alias("last_value"),
        F.sum("writes").alias("n_writes"),
    ).withColumn("day", utc_date(F.col("hour")))


def land_points(spark: SparkSession, points: DataFrame, series_path: str, rollup_path: str) -> None:
    """Adds ``points`` to the stored series and brings the summaries of the hours they touch up to date.

    Only the series' partitions of the touched dates are read.  A device's hour is computed for all its
    owners and sensor types; summaries that haven't changed aren't stored again.
    """
    append_series(points, series_path)
    touched = points.select("event_date", "device_name", utc_hour(F.col("ts")).alias("hour")).distinct()
    days = [r[0] for r in touched.select("event_date").distinct().collect()]  # a few dates
    stored = read_series(spark, series_path).where(F.col("event_date").isin(days)).withColumn("hour", utc_hour(F.col("ts")))
    again = stored.join(touched.drop("event_date"), ["device_name", "hour"], "left_semi").drop("hour")
    summaries = hourly_summaries(again).to(spark.createDataFrame([], ROLLUP_SCHEMA).schema)
    append_new(summaries, rollup_path, ["day", *HOUR_KEY, "n_writes"], ["day"], order=["device_name", "hour"])


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The valid summary of every hour that has points."""
    rows = spark.read.schema(ROLLUP_SCHEMA).parquet(path)
    valid = F.max_by(F.struct(*SUMMARY_COLUMNS), F.col("n_writes")).alias("s")
    return rows.groupBy("day", *HOUR_KEY).agg(valid).select(*HOUR_KEY, "s.*").where(F.col("n_points") > 0)
