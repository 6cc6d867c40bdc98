"""Jobs over the registry tables and batches of registry requests.

Jobs that change the registry write the new table snapshot and the per-request status
table under one run folder (see :mod:`sensorlake.session`) and return the stored status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import health as H
from sensorlake.operators import registry as R
from sensorlake.session import run_dir
from sensorlake.sources import tables
from sensorlake.sources.snapshots import write_and_read, write_snapshot


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    return tables.registry_counts(tables.read_registry(spark, folder))


def check_registry(spark: SparkSession, folder: str) -> DataFrame:
    reg = tables.read_registry(spark, folder)
    return R.check_registry(reg["app_users"], reg["devices"], reg["sensors"])


def device_owners(spark: SparkSession, folder: str) -> DataFrame:
    return R.device_owners(_t(spark, folder, "devices"), _t(spark, folder, "app_users"))


def latest_device(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_device(_t(spark, folder, "devices"))


def device_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.device_counts(_t(spark, folder, "app_users"), _t(spark, folder, "devices"))


def sensor_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.sensor_counts(_t(spark, folder, "app_users"), _t(spark, folder, "devices"), _t(spark, folder, "sensors"))


def onboarding_status(spark: SparkSession, folder: str) -> DataFrame:
    return R.onboarding_status(
        _t(spark, folder, "app_users"), _t(spark, folder, "devices"), _t(spark, folder, "sensors")
    )


def fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    return R.fleet_status(_t(spark, folder, "devices"))


def flag_devices(spark: SparkSession, folder: str) -> DataFrame:
    return H.flag_devices(_t(spark, folder, "devices"))


def lookup_registry(spark: SparkSession, folder: str) -> DataFrame:
    return R.lookup_registry(
        _t(spark, folder, "registry_ops"), _t(spark, folder, "devices"), _t(spark, folder, "sensors"),
        _t(spark, folder, "app_users"),
    )


def owned_sensors(spark: SparkSession, folder: str) -> DataFrame:
    ops = _t(spark, folder, "registry_ops").where(F.col("op") == "list_sensors")
    return R.owned_sensors(ops, _t(spark, folder, "devices"), _t(spark, folder, "sensors"))


def validate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_registrations(
        _t(spark, folder, "signup_requests"), _t(spark, folder, "device_requests"),
        _t(spark, folder, "sensor_requests"),
    )


def _store(spark: SparkSession, job: str, status: DataFrame, table: DataFrame, table_name: str) -> DataFrame:
    """Writes the per-request status and the new table snapshot under one run folder."""
    root = run_dir(spark, job)
    stored = write_and_read(spark, status, f"{root}/status")
    write_snapshot(table, f"{root}/{table_name}")
    return stored


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    status, new_users = R.register_users(_t(spark, folder, "app_users"), _t(spark, folder, "signup_requests"))
    return _store(spark, "register_users", status, new_users, "app_users")


def register_devices(spark: SparkSession, folder: str) -> DataFrame:
    status, new_devices = R.register_devices(
        _t(spark, folder, "devices"), _t(spark, folder, "app_users"), _t(spark, folder, "device_requests")
    )
    return _store(spark, "register_devices", status, new_devices, "devices")


def register_sensors(spark: SparkSession, folder: str) -> DataFrame:
    status, new_sensors = R.register_sensors(
        _t(spark, folder, "sensors"), _t(spark, folder, "devices"), _t(spark, folder, "sensor_requests")
    )
    return _store(spark, "register_sensors", status, new_sensors, "sensors")


def remove_devices(spark: SparkSession, folder: str) -> DataFrame:
    ops = _t(spark, folder, "registry_ops").where(F.col("op") == "remove_device")
    status, new_devices = R.remove_devices(_t(spark, folder, "devices"), _t(spark, folder, "sensors"), ops)
    return _store(spark, "remove_devices", status, new_devices, "devices")


def remove_sensors(spark: SparkSession, folder: str) -> DataFrame:
    ops = _t(spark, folder, "registry_ops").where(F.col("op") == "remove_sensor")
    status, new_sensors = R.remove_sensors(_t(spark, folder, "sensors"), ops)
    return _store(spark, "remove_sensors", status, new_sensors, "sensors")
