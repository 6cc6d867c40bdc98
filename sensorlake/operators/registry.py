"""Registry jobs: lookups, counts, onboarding, bulk registration and removal, checks.

Single-row inserts and deletes become bulk jobs over a batch of requests: each returns a
status per request and the new table (a snapshot).  New ids are the table's high-water
mark plus the rank by ``seq`` among the accepted requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.ranking import number_rows
from sensorlake.functions.text import blank_to_null, is_blank
from sensorlake.operators.health import status_tone

# Column length limits of the registry's DDL.
MAX_USER_TEXT = 255
MAX_DEVICE_NAME = 255
MAX_SENSOR_TYPE = 50
MAX_DEVICE_STATUS = 10
# Limits of the signup form.
MAX_SIGNUP_NAME = 100
MAX_SIGNUP_EMAIL = 100


# ---------------------------------------------------------------- joins and lookups


def device_owners(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Each device whose owner exists, with the owner's id, name and email."""
    return devices.join(users, "user_id", "inner").select(
        "device_id", "device_name", "user_id", "user_name", "email"
    )


def latest_device(devices: DataFrame) -> DataFrame:
    """Each owner's most recently created device (highest device_id)."""
    return (
        devices.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("device_id").alias("device_id"), F.max_by("device_name", "device_id").alias("device_name"))
    )


def lookup_registry(keys: DataFrame, devices: DataFrame, sensors: DataFrame, users: DataFrame) -> DataFrame:
    """Bulk lookups for the user_id and device_id values in ``keys``.

    Devices by owner, sensors by device and users by id.  Keys are de-duplicated first, so
    the equi-joins never multiply registry rows.
    """
    user_keys = keys.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("lookup_key")).distinct()
    device_keys = keys.where(F.col("device_id").isNotNull()).select(F.col("device_id").alias("lookup_key")).distinct()
    by_owner = devices.join(user_keys, devices["user_id"] == user_keys["lookup_key"]).select(
        F.lit("device_by_owner").alias("kind"), "lookup_key", F.col("device_id").alias("row_id")
    )
    by_device = sensors.join(device_keys, sensors["device_id"] == device_keys["lookup_key"]).select(
        F.lit("sensor_by_device").alias("kind"), "lookup_key", F.col("sensor_id").alias("row_id")
    )
    by_id = users.join(user_keys, users["user_id"] == user_keys["lookup_key"]).select(
        F.lit("user_by_id").alias("kind"), "lookup_key", F.col("user_id").alias("row_id")
    )
    return by_owner.unionByName(by_device).unionByName(by_id)


def owned_sensors(requests: DataFrame, devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """'Sensors of my device' requests: listed only when the user owns the device.

    ``requests`` has ``seq, user_id, device_id``.  An owned device without sensors gives
    one ``ok`` row with null sensor fields; any other request gives one ``not_found`` row.
    """
    owned = devices.select("device_id", "user_id").distinct()
    asked = requests.select("seq", "user_id", "device_id")
    checked = asked.join(owned.withColumn("_owned", F.lit(True)), ["device_id", "user_id"], "left")
    listing = sensors.select("device_id", "sensor_id", "name", "sensor_type", "location")
    out = checked.join(listing, "device_id", "left")
    ok = F.coalesce(F.col("_owned"), F.lit(False))
    return out.select(
        "seq",
        F.when(ok, F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("sensor_id", "name", "sensor_type", "location")],
    ).distinct()


# ---------------------------------------------------------------- counts


def device_counts(users: DataFrame, devices: DataFrame) -> DataFrame:
    per_owner = devices.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return users.select("user_id").join(per_owner, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_devices")
    )


def sensor_counts(users: DataFrame, devices: DataFrame, sensors: DataFrame) -> DataFrame:
    per_device = sensors.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    per_owner = (
        devices.where(F.col("user_id").isNotNull())
        .join(per_device, "device_id")
        .groupBy("user_id")
        .agg(F.sum("n").alias("n"))
    )
    return users.select("user_id").join(per_owner, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_sensors")
    )


def onboarding_status(users: DataFrame, devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """Whether each user has devices and sensors, and the next onboarding step."""
    both = device_counts(users, devices).join(sensor_counts(users, devices, sensors), "user_id")
    has_d, has_s = F.col("n_devices") > 0, F.col("n_sensors") > 0
    return both.select(
        "user_id",
        has_d.alias("has_devices"),
        has_s.alias("has_sensors"),
        F.when(has_d & has_s, F.lit("dashboard")).when(has_d, F.lit("add-sensors")).otherwise(F.lit("add-device")).alias("next_step"),
    )


def fleet_status(devices: DataFrame) -> DataFrame:
    """Per owner: total, offline, warning and alerting (offline + warning) devices."""
    tone = status_tone(F.col("device_status"))
    return (
        devices.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_total"),
            F.count_if(tone == "offline").alias("n_offline"),
            F.count_if(tone == "warning").alias("n_warning"),
        )
        .withColumn("n_alerting", F.col("n_offline") + F.col("n_warning"))
    )


# ---------------------------------------------------------------- validation


def _violations(kind: str, rules: list[tuple[Column, str]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in rules]))


def email_is_invalid(email: Column) -> Column:
    """Not exactly one '@' with text before and after it (null is reported as blank)."""
    at = F.instr(email, "@")
    one_at = F.length(email) - F.length(F.regexp_replace(email, "@", "")) == 1
    return email.isNotNull() & ~(one_at & (at > 1) & (at < F.length(email)))


def user_violations() -> Column:
    name, email = F.col("user_name"), F.col("email")
    return _violations(
        "user",
        [
            (is_blank(name), "name_blank"),
            (F.coalesce(F.char_length(name) > MAX_SIGNUP_NAME, F.lit(False)), "name_too_long"),
            (is_blank(email), "email_blank"),
            (F.coalesce(F.char_length(email) > MAX_SIGNUP_EMAIL, F.lit(False)), "email_too_long"),
            (email_is_invalid(email), "email_invalid"),
        ],
    )


def device_violations() -> Column:
    return _violations("device", [(is_blank(F.col("device_name")), "name_blank")])


def sensor_violations() -> Column:
    return _violations(
        "sensor",
        [
            (is_blank(F.col("name")), "name_blank"),
            (is_blank(F.col("sensor_type")), "type_blank"),
            (is_blank(F.col("location")), "location_blank"),
        ],
    )


def validate_registrations(signups: DataFrame, device_requests: DataFrame, sensor_requests: DataFrame) -> DataFrame:
    """One row per (kind, seq, violation); valid requests give none."""
    parts = [
        signups.select(F.lit("user").alias("kind"), "seq", F.explode(user_violations()).alias("violation")),
        device_requests.select(F.lit("device").alias("kind"), "seq", F.explode(device_violations()).alias("violation")),
        sensor_requests.select(F.lit("sensor").alias("kind"), "seq", F.explode(sensor_violations()).alias("violation")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- bulk registration


def _first_in_batch(requests: DataFrame, valid: Column, key: str) -> DataFrame:
    """Adds ``_first``: the lowest seq among valid requests with the same ``key``."""
    firsts = requests.where(valid).groupBy(key).agg(F.min("seq").alias("_first"))
    return requests.join(firsts, key, "left")


def _assign_ids(status: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """Accepted rows get high-water mark + rank by seq; others get a null id."""
    high = table.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    accepted = number_rows(status.where(F.col("status") == "accepted").select("seq"), "seq", "_rank")
    ids = accepted.select("seq", (high + F.col("_rank")).alias(id_col))
    return status.join(ids, "seq", "left")


def register_users(users: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk signup.  Returns ``(status per request, new app_users)``."""
    taken = users.select("email").where(F.col("email").isNotNull()).distinct().withColumn("_taken", F.lit(True))
    req = signups.withColumn("_invalid", F.size(user_violations()) > 0).join(taken, "email", "left")
    valid = ~F.col("_invalid") & F.col("_taken").isNull()
    req = _first_in_batch(req, valid, "email")
    status = (
        F.when(F.col("_invalid"), F.lit("invalid"))
        .when(F.col("_taken"), F.lit("email_taken"))
        .when(F.col("seq") > F.col("_first"), F.lit("duplicate_in_batch"))
        .otherwise(F.lit("accepted"))
    )
    result = _assign_ids(req.withColumn("status", status), users, "user_id")
    added = result.where(F.col("status") == "accepted").select(*users.columns)
    return result.select("seq", "status", "user_id"), users.unionByName(added)


def register_devices(devices: DataFrame, users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk device creation.  Returns ``(status per request, new devices)``."""
    names = devices.select("device_name").where(F.col("device_name").isNotNull()).distinct()
    req = (
        requests.withColumn("_invalid", is_blank(F.col("device_name")))
        .join(users.select("user_id").distinct().withColumn("_user", F.lit(True)), "user_id", "left")
        .join(names.withColumn("_taken", F.lit(True)), "device_name", "left")
    )
    valid = ~F.col("_invalid") & F.col("_user").isNotNull() & F.col("_taken").isNull()
    req = _first_in_batch(req, valid, "device_name")
    status = (
        F.when(F.col("_invalid"), F.lit("invalid"))
        .when(F.col("_user").isNull(), F.lit("unknown_user"))
        .when(F.col("_taken"), F.lit("name_taken"))
        .when(F.col("seq") > F.col("_first"), F.lit("duplicate_in_batch"))
        .otherwise(F.lit("accepted"))
    )
    result = _assign_ids(req.withColumn("status", status), devices, "device_id")
    added = result.where(F.col("status") == "accepted").select(
        "device_id", "user_id", "device_name",
        F.lit("offline").alias("device_status"),
        F.lit(None).cast("timestamp_ntz").alias("last_seen"),
    )
    return result.select("seq", "status", "device_id"), devices.unionByName(added)


def register_sensors(sensors: DataFrame, devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk sensor creation on each user's latest device.  Returns ``(status, new sensors)``."""
    latest = latest_device(devices).select("user_id", F.col("device_id").alias("_latest"))
    req = requests.withColumn("_invalid", F.size(sensor_violations()) > 0).join(latest, "user_id", "left")
    status = (
        F.when(F.col("_invalid"), F.lit("invalid"))
        .when(F.col("_latest").isNull(), F.lit("no_device"))
        .otherwise(F.lit("accepted"))
    )
    req = req.withColumn("status", status).withColumn(
        "device_id", F.when(F.col("status") == "accepted", F.col("_latest"))
    )
    result = _assign_ids(req, sensors, "sensor_id")
    added = result.where(F.col("status") == "accepted").select(
        "sensor_id", "device_id", "name", "sensor_type", "location",
        blank_to_null(F.col("ip_address")).alias("ip_address"),
        blank_to_null(F.col("description")).alias("description"),
        F.col("requested_at").cast("timestamp_ntz").alias("created_at"),
    )
    return result.select("seq", "status", "device_id", "sensor_id"), sensors.unionByName(added)


def remove_devices(devices: DataFrame, sensors: DataFrame, ops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk device deletion refusing devices that still have sensors."""
    exists = devices.select("device_id").distinct().withColumn("_exists", F.lit(True))
    used = sensors.select("device_id").where(F.col("device_id").isNotNull()).distinct().withColumn("_used", F.lit(True))
    req = ops.select("seq", "device_id").join(exists, "device_id", "left").join(used, "device_id", "left")
    status = (
        F.when(F.col("_exists").isNull(), F.lit("not_found"))
        .when(F.col("_used"), F.lit("has_sensors"))
        .otherwise(F.lit("removed"))
    )
    result = req.select("seq", "device_id", status.alias("status"))
    gone = result.where(F.col("status") == "removed").select("device_id")
    return result, devices.join(gone, "device_id", "left_anti")


def remove_sensors(sensors: DataFrame, ops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk sensor deletion; every request for an id that existed before the batch is 'removed'."""
    exists = sensors.select("sensor_id").distinct().withColumn("_exists", F.lit(True))
    req = ops.select("seq", "sensor_id").join(exists, "sensor_id", "left")
    result = req.select(
        "seq", "sensor_id",
        F.when(F.col("_exists"), F.lit("removed")).otherwise(F.lit("not_found")).alias("status"),
    )
    gone = result.where(F.col("status") == "removed").select("sensor_id")
    return result, sensors.join(gone, "sensor_id", "left_anti")


# ---------------------------------------------------------------- constraint checks


def check_registry(users: DataFrame, devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """Violations the source database would enforce: duplicate keys, orphans, missing
    required values and over-long text (lengths in characters)."""
    tables = {"app_users": (users, "user_id"), "devices": (devices, "device_id"), "sensors": (sensors, "sensor_id")}
    parts = []
    for name, (df, key) in tables.items():
        dups = df.groupBy(key).count().where(F.col("count") > 1)
        parts.append(
            dups.select(
                F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                F.lit("duplicate_key").alias("problem"), F.lit(None).cast("string").alias("column"),
            )
        )
    user_ids = users.select("user_id").distinct()
    device_ids = devices.select("device_id").distinct()
    orphan_devices = devices.where(F.col("user_id").isNotNull()).join(user_ids, "user_id", "left_anti")
    orphan_sensors = sensors.join(device_ids, "device_id", "left_anti")
    parts.append(orphan_devices.select(F.lit("devices"), F.col("device_id"), F.lit("orphan"), F.lit("user_id")))
    parts.append(orphan_sensors.select(F.lit("sensors"), F.col("sensor_id"), F.lit("orphan"), F.lit("device_id")))

    def rule(df: DataFrame, table: str, key: str, cols: list[str], problem: str, test) -> None:
        for c in cols:
            parts.append(df.where(test(F.col(c))).select(F.lit(table), F.col(key), F.lit(problem), F.lit(c)))

    rule(users, "app_users", "user_id", ["user_name", "email"], "null_required", lambda c: c.isNull())
    rule(sensors, "sensors", "sensor_id", ["name", "sensor_type"], "null_required", lambda c: c.isNull())
    rule(users, "app_users", "user_id", ["user_name", "email", "address", "phone"], "too_long",
         lambda c: F.char_length(c) > MAX_USER_TEXT)
    rule(devices, "devices", "device_id", ["device_name"], "too_long", lambda c: F.char_length(c) > MAX_DEVICE_NAME)
    rule(devices, "devices", "device_id", ["device_status"], "too_long", lambda c: F.char_length(c) > MAX_DEVICE_STATUS)
    rule(sensors, "sensors", "sensor_id", ["sensor_type"], "too_long", lambda c: F.char_length(c) > MAX_SENSOR_TYPE)
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.toDF("table_name", "key_value", "problem", "column").distinct()
