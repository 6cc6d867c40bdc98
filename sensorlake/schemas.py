"""Fixed schemas of the stored tables.  Nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()
DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APP_USERS = _schema(
    ("user_id", LONG), ("user_name", STR), ("email", STR), ("address", STR), ("phone", STR)
)
DEVICES = _schema(
    ("device_id", LONG), ("user_id", LONG), ("device_name", STR), ("device_status", STR),
    ("last_seen", TS_NTZ),
)
SENSORS = _schema(
    ("sensor_id", LONG), ("device_id", LONG), ("name", STR), ("sensor_type", STR),
    ("location", STR), ("ip_address", STR), ("description", STR), ("created_at", TS_NTZ),
)
# Landed broker feed: arrival number, arrival time and the UTF-8 payload as sent.
RAW_MESSAGES = _schema(("seq", LONG), ("ingest_ts", TS), ("payload", STR))
ALERT_MESSAGES = _schema(("seq", LONG), ("ingest_ts", TS), ("payload", STR))
SERIES = _schema(
    ("user_id", LONG), ("device_name", STR), ("sensor_type", STR), ("ts", TS), ("value", DBL),
    ("event_date", T.DateType()), ("seq", LONG),
)
DEVICE_EXPORTS = _schema(
    ("export_id", LONG), ("user_id", LONG), ("exported_at", TS), ("body", STR)
)
SIGNUP_REQUESTS = _schema(
    ("seq", LONG), ("requested_at", TS), ("user_name", STR), ("email", STR), ("address", STR),
    ("phone", STR),
)
DEVICE_REQUESTS = _schema(
    ("seq", LONG), ("requested_at", TS), ("user_id", LONG), ("device_name", STR)
)
SENSOR_REQUESTS = _schema(
    ("seq", LONG), ("requested_at", TS), ("user_id", LONG), ("name", STR), ("sensor_type", STR),
    ("location", STR), ("ip_address", STR), ("description", STR),
)
REGISTRY_OPS = _schema(
    ("seq", LONG), ("requested_at", TS), ("op", STR), ("user_id", LONG), ("device_id", LONG),
    ("sensor_id", LONG),
)

TABLES: dict[str, T.StructType] = {
    "app_users": APP_USERS,
    "devices": DEVICES,
    "sensors": SENSORS,
    "raw_messages": RAW_MESSAGES,
    "alert_messages": ALERT_MESSAGES,
    "alert_log": ALERT_MESSAGES,
    "series": SERIES,
    "device_exports": DEVICE_EXPORTS,
    "signup_requests": SIGNUP_REQUESTS,
    "device_requests": DEVICE_REQUESTS,
    "sensor_requests": SENSOR_REQUESTS,
    "registry_ops": REGISTRY_OPS,
}
