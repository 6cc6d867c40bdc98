"""How stored readings relate to what models learned: drift since training, and ranges per sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.ranking import quantiles, running_counts, value_counts
from sensorlake.operators import anomaly as A
from sensorlake.operators import enrich as E

#: Factor of the two-sample Kolmogorov-Smirnov test at the 5 % level.
KS_FACTOR = 1.36


def finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def model_drift(trained: DataFrame, new: DataFrame, factor: float = KS_FACTOR) -> DataFrame:
    """Per device with values in both samples, how far the ``new`` ones moved from the ``trained`` ones.

    ``distance`` is the largest difference between the two shares of values up to any number.  It is
    counted in whole numbers: each value weighs its count in one sample times the size of the other, so
    that one running total over the distinct values holds the difference of both shares.
    """
    samples = trained.select("device_name", "value", F.lit(0).alias("later")).unionByName(
        new.select("device_name", "value", F.lit(1).alias("later"))
    ).where(finite(F.col("value")))
    counts = value_counts(samples, ["device_name", "later"])
    later = F.col("later") == 1

    def of_sample(amount: Column, which: Column) -> Column:
        return F.max(F.when(which, amount))

    medians = quantiles(counts, ["device_name", "later"], [0.5], F.sum("n").alias("size"))
    devices = medians.groupBy("device_name").agg(
        of_sample(F.col("size"), ~later).alias("n_trained"), of_sample(F.col("size"), later).alias("n_new"),
        (of_sample(F.col("quantiles")[0], later) - of_sample(F.col("quantiles")[0], ~later)).alias("shift"),
    ).where("n_trained is not null and n_new is not null")
    weight = F.when(later, -F.col("n_trained")).otherwise(F.col("n_new")).cast("decimal(19,0)")
    weighed = counts.join(devices, "device_name").groupBy("device_name", "value").agg(
        F.sum((F.col("n").cast("decimal(19,0)") * weight).cast("decimal(38,0)")).alias("n")
    )
    apart = running_counts(weighed, ["device_name"]).groupBy("device_name").agg(
        F.max(F.abs(F.col("before") + F.col("n"))).cast("double").alias("apart")
    )
    pairs = F.col("n_trained").cast("double") * F.col("n_new")
    limit = F.lit(factor) * F.sqrt((F.col("n_trained") + F.col("n_new")) / pairs)
    return devices.join(apart, "device_name").withColumn("distance", F.col("apart") / pairs).select(
        "device_name", "n_trained", "n_new", "distance", "shift", (F.col("distance") > limit).alias("drifted")
    )


def sensor_ranges(history: DataFrame, devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """Normal range per registered sensor, and the anomalies that the range of its whole device misses or
    invents.  A sensor without a value under the cap has no row.

    Sensors are matched once for each type that a device sends, not for each reading.
    """
    points = history.where(finite(F.col("value")))
    types = E.attach_device(points.select("device_name", "sensor_type").distinct(), devices)
    matched = E.match_sensors(types, sensors).where("sensor_id is not null").select(
        "device_name", F.col("sensor_type").alias("sent_type"), "device_id", "sensor_id"
    )
    same_type = F.col("sensor_type").eqNullSafe(F.col("sent_type"))
    counts = value_counts(points, ["device_name", "sensor_type"])
    owned = counts.join(matched.withColumnRenamed("device_name", "name"), (F.col("device_name") == F.col("name")) & same_type)

    def bounds(of: DataFrame, key: str, name: str) -> DataFrame:
        fitted = A.normal_range(of.where(F.col("value") <= A.MAX_VALID).groupBy(key, "value").agg(F.sum("n").alias("n")), [key])
        return fitted.select(key, *[F.round(f"{end}_bound", 6).alias(f"{name}{end}_bound") for end in ("lower", "upper")])

    judged = owned.join(bounds(owned, "sensor_id", ""), "sensor_id").join(bounds(counts, "device_name", "device_"), "device_name")
    v, n = F.col("value"), F.col("n")
    outside = (v < F.col("lower_bound")) | (v > F.col("upper_bound"))
    device_outside = (v < F.col("device_lower_bound")) | (v > F.col("device_upper_bound"))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, n).otherwise(0))

    return judged.groupBy("sensor_id", "device_id", "lower_bound", "upper_bound").agg(
        F.sum(n).alias("n_values"), total(outside).alias("n_outside"),
        total(outside & ~device_outside).alias("n_missed"), total(~outside & device_outside).alias("n_invented"),
    )
