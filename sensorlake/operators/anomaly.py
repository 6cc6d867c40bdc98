"""Anomaly models per key: a capped interquartile normal range, a scaler and an isolation
forest, trained from stored history, then used to label readings and build alerts.

``keys`` is the model grain: ``["device_name"]`` gives one model per device, ``[]`` one
model for everything.  Every step is a grouped aggregate or an equi-join on the keys, so
one device's failure (too few rows, nothing under the cap) only sets its own status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.ranking import quantiles, value_counts
from sensorlake.functions.text import alnum_key
from sensorlake.operators import forest as FR
from sensorlake.session import run_dir
from sensorlake.sources.snapshots import write_and_read

MAX_VALID = 40.0
IQR_K = 1.5
MIN_ROWS = 50
GLOBAL_KEY = "_model"

STATUS_OK = "ok"
STATUS_TOO_FEW = "too_few_rows"
STATUS_EMPTY_CAP = "empty_after_cap"
STATUS_EMPTY_IQR = "empty_after_iqr"
STATUS_FAILED = "failed"

ALERT_TITLE = "Sensor anomaly detected"
NO_RANGE_TEXT = "the expected range"


def model_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """The key columns to group by; a constant key stands for the global model."""
    if keys:
        return df, list(keys)
    return df.withColumn(GLOBAL_KEY, F.lit("all")), [GLOBAL_KEY]


def capped(history: DataFrame, max_valid: float = MAX_VALID) -> DataFrame:
    return history.where(F.col("value") <= F.lit(max_valid))


def _bounds(q1: Column, q3: Column, max_valid: float, k: float) -> tuple[Column, Column]:
    iqr = q3 - q1
    return F.greatest(F.lit(0.0), q1 - k * iqr), F.least(F.lit(max_valid), q3 + k * iqr)


def fit_normal_range(
    history: DataFrame, keys: list[str], max_valid: float = MAX_VALID, k: float = IQR_K, approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Per key: quartiles of the values at or under ``max_valid`` and the clamped range.

    Exact quartiles are linearly interpolated and come from counted values dealt over the cluster, so a
    key may be of any size; ``approx=True`` takes one pass with ``percentile_approx`` instead.
    """
    if approx:
        q = F.percentile_approx("value", [0.25, 0.75], accuracy).alias("quantiles")
        return _range_of(capped(history, max_valid).groupBy(*keys).agg(q), keys, max_valid, k)
    return normal_range(value_counts(capped(history, max_valid), keys), keys, max_valid, k)


def normal_range(counts: DataFrame, keys: list[str], max_valid: float = MAX_VALID, k: float = IQR_K) -> DataFrame:
    """``fit_normal_range`` of counted values ``(keys..., value, n)``, all at or under the cap."""
    return _range_of(quantiles(counts, keys, [0.25, 0.75]), keys, max_valid, k)


def _range_of(quart: DataFrame, keys: list[str], max_valid: float, k: float) -> DataFrame:
    q1, q3 = F.col("quantiles")[0], F.col("quantiles")[1]
    lower, upper = _bounds(q1, q3, max_valid, k)
    return quart.select(
        *keys, q1.alias("q1"), q3.alias("q3"), lower.alias("lower_bound"), upper.alias("upper_bound"),
        F.lit(max_valid).alias("max_valid_reading"),
    )


def training_set(history: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """History rows inside their key's range, both ends inclusive."""
    joined = history.join(ranges.select(*keys, "lower_bound", "upper_bound"), keys)
    return joined.where(F.col("value").between(F.col("lower_bound"), F.col("upper_bound")))


def scaler(train: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: mean and population standard deviation (1 where it is 0)."""
    sd = F.stddev_pop("value")
    return train.groupBy(*keys).agg(
        F.avg("value").alias("mean"),
        F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale"),
        F.count(F.lit(1)).alias("n_train"),
    )


def standardize(train: DataFrame, keys: list[str]) -> DataFrame:
    """Each training row with its key's mean, scale and ``z = (value - mean) / scale``."""
    stats = scaler(train, keys)
    return train.join(stats, keys).withColumn("z", (F.col("value") - F.col("mean")) / F.col("scale"))


MODEL_COLUMNS = [
    "status", "n_rows", "n_train", "lower_bound", "upper_bound", "max_valid_reading", "mean", "scale",
    "score_threshold", "breaks", "scores", "anomaly_lo", "anomaly_hi", "error",
]


def train_models(
    history: DataFrame,
    keys: list[str],
    min_rows: int = MIN_ROWS,
    max_valid: float = MAX_VALID,
    k: float = IQR_K,
    trees: int = FR.DEFAULT_TREES,
    sample: int = FR.DEFAULT_SAMPLE,
    contamination: float = FR.DEFAULT_CONTAMINATION,
    seed: int = FR.DEFAULT_SEED,
    grow: FR.Grow = FR.grow_forest,
) -> DataFrame:
    """One model row per key of ``history`` (a ``scan_history`` result) with a status.

    ``n_rows`` counts history rows before any filter; keys under ``min_rows`` are not
    fitted.  ``ok`` models carry the range, scaler and forest; other statuses carry nulls.
    A key whose forest can't be grown is ``failed`` and has the ``error``.
    """
    hist, kc = model_keys(history, keys)
    counts = hist.groupBy(*kc).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value") <= F.lit(max_valid)).alias("_n_capped"),
    )
    # Five steps below read the rows of fitted keys; they are picked once.
    picked = hist.join(counts.where(F.col("n_rows") >= min_rows).select(*kc), kc, "left_semi")
    eligible = write_and_read(hist.sparkSession, picked, run_dir(hist.sparkSession, "training_rows"))
    ranges = fit_normal_range(eligible, kc, max_valid, k)
    train = training_set(eligible, ranges, kc)
    stats = scaler(train, kc)
    row_cols = [c for c in ("user_id", "device_name", "sensor_type", "ts") if c in train.columns and c not in kc]
    forest = FR.fit_forest(train.select(*kc, "value", *row_cols), kc, row_cols, trees, sample, contamination, seed, grow)
    models = (
        counts.join(ranges.drop("q1", "q3"), kc, "left")
        .join(stats, kc, "left")
        .join(forest, kc, "left")
    )
    status = (
        F.when(F.col("n_rows") < min_rows, F.lit(STATUS_TOO_FEW))
        .when(F.col("_n_capped") == 0, F.lit(STATUS_EMPTY_CAP))
        .when(F.coalesce(F.col("n_train"), F.lit(0)) == 0, F.lit(STATUS_EMPTY_IQR))
        .when(F.col("error").isNotNull(), F.lit(STATUS_FAILED))
        .otherwise(F.lit(STATUS_OK))
    )
    ok = status == STATUS_OK
    out = models.withColumn("status", status).select(
        *kc, "status", "n_rows",
        *[F.when(ok, F.col(c)).alias(c) for c in MODEL_COLUMNS if c not in ("status", "n_rows", "error")], "error",
    )
    return out.drop(GLOBAL_KEY) if not keys else out


def ok_models(models: DataFrame) -> DataFrame:
    return models.where(F.col("status") == STATUS_OK)


def label_readings(readings: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """Joins readings to their key's ok model and labels them -1 (anomalous) or 1.

    Strictly outside the range is -1; otherwise the forest's intervals decide.  A model
    without a range (null bounds) is decided by the forest alone.  Only the columns needed
    for labelling and alert text travel with the join, not the forest's step arrays.
    """
    slim = ok_models(models)
    if keys:
        kc = list(keys)
    else:
        readings = readings.withColumn(GLOBAL_KEY, F.lit("all"))
        slim, kc = slim.withColumn(GLOBAL_KEY, F.lit("all")), [GLOBAL_KEY]
    slim = slim.select(*kc, "lower_bound", "upper_bound", "max_valid_reading", "anomaly_lo", "anomaly_hi")
    # The global model is a single row, so broadcasting it is bounded; per-key model tables
    # grow with the fleet and are left to the planner.
    joined = readings.join(slim, kc) if keys else readings.join(F.broadcast(slim), kc).drop(GLOBAL_KEY)
    v = F.col("value")
    out_of_range = F.coalesce((v < F.col("lower_bound")) | (v > F.col("upper_bound")), F.lit(False))
    flagged = F.coalesce(FR.forest_flags(v, F.col("anomaly_lo"), F.col("anomaly_hi")), F.lit(False))
    return (
        joined.withColumn("out_of_range", out_of_range)
        .withColumn("label", F.when(out_of_range | flagged, F.lit(-1)).otherwise(F.lit(1)).cast("int"))
        .drop("anomaly_lo", "anomaly_hi")
    )


def two_decimals(x: Column) -> Column:
    """Two decimals, rounded half away from zero on the double's exact value, no grouping."""
    return F.call_function("format_number", x, F.lit("0.00"))


def build_alerts(labelled: DataFrame) -> DataFrame:
    """Alert records for readings labelled -1: severity, title, message and threshold."""
    v, upper, cap = F.col("value"), F.col("upper_bound"), F.col("max_valid_reading")
    critical = F.coalesce(v > cap, F.lit(False)) | F.coalesce(v > upper, F.lit(False))
    threshold_text = F.coalesce(two_decimals(upper), F.lit(NO_RANGE_TEXT))
    message = F.concat(
        F.coalesce(F.col("sensor_type"), F.lit("")), F.lit(" reading "), two_decimals(v),
        F.lit(" exceeded the learned normal range (threshold: "), threshold_text, F.lit(")."),
    )
    return labelled.where(F.col("label") == -1).select(
        "*",
        F.when(critical, F.lit("critical")).otherwise(F.lit("warning")).alias("severity"),
        F.lit(ALERT_TITLE).alias("title"),
        message.alias("message"),
        upper.alias("threshold"),
    )


def evaluate_models(history: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """Per ok model: history rows, rows outside the range, rows labelled -1, and the rest."""
    labelled = label_readings(history, models, keys)
    counts = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("out_of_range")).alias("n_out_of_range"),
        F.count_if(F.col("label") == -1).alias("n_anomalous"),
    )
    return counts.withColumn("n_normal", F.col("n_rows") - F.col("n_anomalous"))


def model_coverage(models: DataFrame) -> DataFrame:
    return models.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_devices"), F.sum("n_rows").cast("long").alias("n_rows")
    )


BACKTEST_COLUMNS = ["day", "device_name", "lower_bound", "upper_bound", "n_points", "n_out_of_range", "n_anomalous"]


def backtest_history(points: DataFrame, lookback_days: int) -> DataFrame:
    """``points`` once for each stored ``day`` whose model learns from them: the ``lookback_days`` after
    their own date."""
    days = points.select(F.col("event_date").alias("day")).distinct()
    date = F.col("event_date")
    later = F.explode(F.sequence(F.date_add(date, 1), F.date_add(date, lookback_days)))
    return points.withColumn("day", later).join(days, "day", "left_semi")


def judge_days(points: DataFrame, models: DataFrame) -> DataFrame:
    """Each day's points of each device against the model of that ``day``, by bounds of six decimals."""
    bounds = {c: F.round(c, 6) for c in ("lower_bound", "upper_bound")}
    labelled = label_readings(points.withColumnRenamed("event_date", "day"), models.withColumns(bounds), ["day", "device_name"])
    return labelled.groupBy("day", "device_name", *bounds).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("out_of_range")).alias("n_out_of_range"),
        F.count_if(F.col("label") == -1).alias("n_anomalous"),
    ).select(*BACKTEST_COLUMNS)


def sensor_type_profile(points: DataFrame, cap: float = MAX_VALID) -> DataFrame:
    """Per normalised sensor type: count, range and exact quartiles of all values, and how many are above
    the cap that learning a normal range applies."""
    finite = points.where(~F.isnan("value") & (F.abs("value") < F.lit(float("inf"))))
    typed = finite.select(alnum_key(F.col("sensor_type")).alias("sensor_type"), "value")
    n, v = F.col("n"), F.col("value")
    profile = quantiles(
        value_counts(typed, ["sensor_type"]), ["sensor_type"], [0.25, 0.5, 0.75], F.sum(n).alias("n_values"), F.min(v).alias("min_value"),
        F.max(v).alias("max_value"), F.sum(F.when(v > cap, n).otherwise(0)).alias("n_above_cap"),
    )
    q = F.col("quantiles")
    return profile.select(
        "sensor_type", "n_values", "min_value", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"), "max_value", "n_above_cap"
    )
