"""Storage and anomaly jobs: ingest into the series, compaction, training, scoring, alerts.

Training reads the last-write view of the series in a half-open window before ``as_of``.
The fitted model table is written once per run and read back, so every later step scores
against the same stored models and the forest is fitted only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date
from sensorlake.operators import anomaly as A
from sensorlake.operators import decode as D
from sensorlake.operators import drift as DR
from sensorlake.operators import enrich as E
from sensorlake.operators import rollup as RU
from sensorlake.session import run_dir
from sensorlake.sources import series as S
from sensorlake.sources import tables
from sensorlake.sources.models import load_models, save_models
from sensorlake.sources.snapshots import write_and_read
from sensorlake.sources.sinks import append_messages, publish_alerts as alert_messages, write_quarantine

AS_OF = "2026-03-31T00:00:00Z"
LOOKBACK = "7 days"
DEVICE_KEYS = ["device_name"]
INGEST_COLUMNS = ["seq", "user_id", "device_name", "sensor_type", "ts", "value", "event_date"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


# ---------------------------------------------------------------- storage


def series_points(raw: DataFrame, devices: DataFrame, distinct: bool = True) -> DataFrame:
    """Strict readings of registered devices as owner-tagged series points."""
    readings = E.attach_device(D.decode_readings(raw, distinct=distinct), devices)
    return readings.select(
        "seq", "user_id", "device_name", "sensor_type", "ts", "value", utc_date(F.col("ts")).alias("event_date")
    )


def ingest_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes landed messages, stores readings of registered devices, quarantines the rest."""
    raw, devices = _t(spark, folder, "raw_messages"), _t(spark, folder, "devices")
    root = run_dir(spark, "ingest_telemetry")
    S.append_series(series_points(raw, devices), f"{root}/series")
    write_quarantine(D.rejected_messages(raw, None, devices, ("storage",)), f"{root}/quarantine")
    return S.read_series(spark, f"{root}/series").select(*INGEST_COLUMNS)


def compact_series(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_dir(spark, 'compact_series')}/series"
    S.replace_series(S.compact_series(_t(spark, folder, "series")), path)
    return S.read_series(spark, path).select(*S.SERIES_COLUMNS)


def rollup_series(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the series and its hourly summaries, and reads the summaries back."""
    root = run_dir(spark, "rollup_series")
    RU.land_points(spark, _t(spark, folder, "series"), f"{root}/series", f"{root}/hours")
    return RU.read_rollup(spark, f"{root}/hours")


def history(spark: SparkSession, folder: str, as_of: str = AS_OF, lookback: str = LOOKBACK) -> DataFrame:
    return S.scan_history(_t(spark, folder, "series"), as_of, lookback)


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    return history(spark, folder)


# ---------------------------------------------------------------- ranges and training


def fit_normal_range(spark: SparkSession, folder: str) -> DataFrame:
    return A.fit_normal_range(history(spark, folder), DEVICE_KEYS)


def approx_normal_range(spark: SparkSession, folder: str) -> DataFrame:
    return A.fit_normal_range(history(spark, folder), DEVICE_KEYS, approx=True).drop("max_valid_reading")


def _training(spark: SparkSession, folder: str) -> DataFrame:
    hist = history(spark, folder)
    return A.training_set(hist, A.fit_normal_range(hist, DEVICE_KEYS), DEVICE_KEYS)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    return _training(spark, folder).select("device_name", "sensor_type", "ts", "value")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    return A.standardize(_training(spark, folder), DEVICE_KEYS).select(
        "device_name", "sensor_type", "ts", "mean", "scale", "z"
    )


def stored_models(spark: SparkSession, folder: str, keys: list[str] | None = None, as_of: str = AS_OF) -> DataFrame:
    """Trains models on the series of ``folder``, saves the model table and loads it back."""
    keys = DEVICE_KEYS if keys is None else keys
    path = f"{run_dir(spark, 'models')}/models"
    save_models(A.train_models(history(spark, folder, as_of), keys), path)
    return load_models(spark, path, keys)


TRAIN_COLUMNS = [
    "status", "n_rows", "n_train", "lower_bound", "upper_bound", "max_valid_reading", "mean", "scale", "score_threshold",
]


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    return stored_models(spark, folder).select("device_name", *TRAIN_COLUMNS)


def train_global_model(spark: SparkSession, folder: str) -> DataFrame:
    return stored_models(spark, folder, keys=[]).select(*[c for c in TRAIN_COLUMNS if c != "max_valid_reading"])


def model_store(spark: SparkSession, folder: str) -> DataFrame:
    return stored_models(spark, folder).select(
        "device_name", "status", "lower_bound", "upper_bound", "mean", "scale", "score_threshold"
    )


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return A.model_coverage(stored_models(spark, folder))


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    return A.evaluate_models(history(spark, folder), stored_models(spark, folder), DEVICE_KEYS)


LOOKBACK_DAYS = 7


def backtest_models(spark: SparkSession, folder: str) -> DataFrame:
    """Trains the models of every stored day on the week before it, all in one pass, and counts what they
    would have flagged on that day."""
    root = run_dir(spark, "backtest_models")
    points = write_and_read(spark, S.compact_series(_t(spark, folder, "series")).where(~F.isnan("value")), f"{root}/points")
    path = f"{root}/models"
    models = A.train_models(A.backtest_history(points, LOOKBACK_DAYS), ["day", "device_name"])
    save_models(models.drop("breaks", "scores"), path)  # whole forests are only for inspection
    return A.judge_days(points, load_models(spark, path, ["day", "device_name"]))


def sensor_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each type of sensor measures across the fleet, to check the cap of the normal range."""
    return A.sensor_type_profile(S.compact_series(_t(spark, folder, "series")))


TRAINED_UNTIL = "2026-03-24T00:00:00Z"


def model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each device still measures what it did in the week its model was trained on."""
    return DR.model_drift(history(spark, folder, TRAINED_UNTIL), history(spark, folder, AS_OF))


def sensor_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """What one range per sensor would find that the range of the whole device doesn't."""
    return DR.sensor_ranges(history(spark, folder), _t(spark, folder, "devices"), _t(spark, folder, "sensors"))


# ---------------------------------------------------------------- scoring and alerts


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    readings = D.decode_scoring_input(_t(spark, folder, "raw_messages"))
    return A.label_readings(readings, stored_models(spark, folder), DEVICE_KEYS)


def score_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder).select("seq", "device_name", "value", "out_of_range", "label")


ALERT_COLUMNS = ["seq", "device_name", "sensor_type", "value", "severity", "title", "message", "threshold", "ts"]


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return A.build_alerts(_labelled(spark, folder))


def build_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _alerts(spark, folder).select(*ALERT_COLUMNS)


def publish_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Builds alert messages and appends them durably to an alert sink."""
    path = f"{run_dir(spark, 'publish_alerts')}/alerts"
    messages = alert_messages(_alerts(spark, folder))
    staged = f"{path}-staged"
    messages.write.mode("overwrite").parquet(staged)
    stored = spark.read.parquet(staged)
    append_messages(stored, path)
    return stored


def backfill_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the whole compacted history against the trained models."""
    points = S.compact_series(_t(spark, folder, "series")).where(~F.isnan("value"))
    labelled = A.label_readings(points, stored_models(spark, folder), DEVICE_KEYS)
    return A.build_alerts(labelled).select(
        "user_id", "device_name", "sensor_type", "ts", "value", "severity", "message", "threshold"
    )
