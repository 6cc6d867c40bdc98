"""Decoding of landed messages: routing, strict and lenient decoders, quarantine reasons.

Every message is parsed once into a VARIANT.  Each branch then derives its typed row and a
``reason`` column that is null when the branch keeps the message, or names the first rule
it breaks, in this order:

``malformed_json`` (not JSON, or a repeated key), ``not_object``, ``bad_field`` (wrong
type, unparseable time, NaN or infinity), ``missing_device`` (blank device name),
``missing_message`` (alerts only) and ``unknown_device`` (no exact registry match, decided
by :mod:`sensorlake.operators.enrich`).

The strict decoders (storage, health, alerts) match keys ignoring case and reject an object
with two keys equal ignoring case.  The lenient scoring decoder looks a field up under its
camelCase key, then its PascalCase key, skipping JSON nulls.

All functions are stateless projections and filters, so they also run on streams; pass
``distinct=False`` there and de-duplicate with the stream's own state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import jsonv as J
from sensorlake.functions.text import is_blank, key_text
from sensorlake.functions.times import utc_date

MALFORMED = "malformed_json"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"
MISSING_DEVICE = "missing_device"
MISSING_MESSAGE = "missing_message"
UNKNOWN_DEVICE = "unknown_device"


def _distinct(df: DataFrame, distinct: bool) -> DataFrame:
    """One row per seq.  Rows sharing a seq are whole copies, so after a deterministic
    decode they are equal in every column and a hash ``distinct`` (partial aggregation
    before the shuffle) removes them without sorting."""
    return df.distinct() if distinct else df


def materialise(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds ``columns`` evaluated once per row.

    The one-element ``inline`` is a Generate node, which filters above it cannot be pushed
    through; without it Catalyst inlines the parsed variant into every predicate and parses
    each payload once per field reference.
    """
    return _materialise_aliased(df, *[c.alias(name) for name, c in columns.items()])


def _materialise_aliased(df: DataFrame, *columns: Column) -> DataFrame:
    """``materialise`` for already aliased columns.

    They are computed in a projection below the ``inline``: Spark evaluates an expression that several
    of them share once in a projection, but each time in a generator.
    """
    packed = df.select("*", F.struct(*columns).alias("_packed"))
    return packed.select("*", F.inline(F.array("_packed"))).drop("_packed")


def parse_objects(raw: DataFrame) -> DataFrame:
    """Adds ``_doc`` (variant), ``_obj`` (object map) and ``_keys`` (its keys, lower-cased)."""
    parsed = materialise(raw, _doc=J.parse(F.col("payload")))
    objects = materialise(parsed, _obj=J.as_object(F.col("_doc")))
    return materialise(objects, _keys=J.keys_lower(F.col("_obj")))


def parse_feed(raw: DataFrame) -> DataFrame:
    """:func:`parse_objects` with ``_lobj``, the object under its lower-cased keys."""
    return materialise(parse_objects(raw), _lobj=J.lower_keys(F.col("_obj"), F.col("_keys")))


def _parse_reason(strict: bool) -> Column:
    doc, obj, lobj = F.col("_doc"), F.col("_obj"), F.col("_lobj")
    reason = F.when(doc.isNull(), F.lit(MALFORMED))
    if strict:
        reason = reason.when(obj.isNotNull() & lobj.isNull(), F.lit(MALFORMED))
    return reason.when(obj.isNull(), F.lit(NOT_OBJECT))


def _message_type(mt: Column, text: Column) -> Column:
    """messageType (``mt``, and its trimmed and lower-cased text); 'sensor' by default."""
    return (
        F.when(J.is_absent_or_null(mt), F.lit("sensor"))
        .when(J.is_string(mt), F.when(text == "", F.lit("sensor")).otherwise(text))
        .otherwise(F.lit(None).cast("string"))
    )


def with_route(parsed: DataFrame) -> DataFrame:
    """Adds the message type and the branches it feeds to the rows of :func:`parse_objects`."""
    typed = materialise(parsed, _mt=J.first_ci(F.col("_obj"), F.col("_keys"), "messagetype"))
    typed = materialise(typed, _mt_text=key_text(J.text(F.col("_mt"))))
    named = F.when(F.col("_obj").isNotNull(), _message_type(F.col("_mt"), F.col("_mt_text")))
    mt = F.col("message_type")
    return (
        materialise(typed, message_type=named).drop("_mt", "_mt_text")
        .withColumn("to_health", F.coalesce(mt == "health", F.lit(False)))
        .withColumn("to_storage", F.coalesce(mt != "health", F.lit(False)))
        .withColumn("to_scoring", F.coalesce(mt == "sensor", F.lit(False)))
    )


def route_messages(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Message type and the branches (health, storage and live, scoring) of each object."""
    routed = with_route(parse_feed(raw)).where(F.col("_obj").isNotNull())
    out = routed.select("seq", "message_type", "to_health", "to_storage", "to_scoring")
    return _distinct(out, distinct)


# ---------------------------------------------------------------- strict field rules


def _str_ok(v: Column) -> Column:
    return J.is_absent_or_null(v) | J.is_string(v)


def _opt_text(v: Column) -> Column:
    return F.when(J.is_string(v), J.text(v))


def _ts_ok(v: Column) -> Column:
    return J.is_absent_or_null(v) | (J.is_string(v) & J.iso_timestamp(J.text(v)).isNotNull())


def _event_ts(v: Column) -> Column:
    """Event time: the parsed timestamp, or the arrival time when it is absent or null."""
    return F.when(J.is_absent_or_null(v), F.col("ingest_ts")).otherwise(
        J.iso_timestamp(J.text(v))
    )


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def with_reading(routed: DataFrame) -> DataFrame:
    """Strict reading fields and the storage branch's decode reason.

    The field lookups and the parsed time are evaluated once per row (``materialise``)
    before the rules that refer to them several times.
    """
    o = F.col("_lobj")
    keys = {"_f_device": "devicename", "_f_type": "sensortype", "_f_ip": "ipaddress", "_f_value": "value", "_f_ts": "timestamp"}
    picked = _materialise_aliased(routed, *[o[k].alias(name) for name, k in keys.items()])
    dev, st, ip, val, ts = (F.col(name) for name in keys)
    parsed = _materialise_aliased(picked, F.when(J.is_string(ts), J.iso_timestamp(J.text(ts))).alias("_f_ts_parsed"))
    ts_parsed = F.col("_f_ts_parsed")
    num = J.number(val)
    value_ok = val.isNull() | (J.is_number(val) & J.is_finite(num))
    ts_ok = J.is_absent_or_null(ts) | ts_parsed.isNotNull()
    fields_ok = _all(_str_ok(dev), _str_ok(st), _str_ok(ip), value_ok, ts_ok)
    device_name = _opt_text(dev)
    reason = (
        _parse_reason(strict=True)
        .when(~fields_ok, F.lit(BAD_FIELD))
        .when(is_blank(device_name), F.lit(MISSING_DEVICE))
    )
    out = _materialise_aliased(
        parsed,
        device_name.alias("device_name"),
        _opt_text(st).alias("sensor_type"),
        F.when(val.isNull(), F.lit(0.0)).otherwise(num).alias("value"),
        F.when(J.is_absent_or_null(ts), F.col("ingest_ts")).otherwise(ts_parsed).alias("ts"),
        _opt_text(ip).alias("ip_address"),
        reason.alias("reason"),
    )
    return out.drop(*keys, "_f_ts_parsed")


def _storage_candidates(raw: DataFrame) -> DataFrame:
    routed = with_route(parse_feed(raw))
    return routed.where(F.col("to_storage") | F.col("_obj").isNull() | F.col("_doc").isNull())


READING_COLUMNS = ["seq", "device_name", "sensor_type", "value", "ts", "ip_address", "ingest_ts"]


def decode_readings(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Strictly decoded readings (blank device names included; the device join drops them)."""
    rows = with_reading(_storage_candidates(raw)).where(
        F.col("reason").isNull() | (F.col("reason") == MISSING_DEVICE)
    )
    return _distinct(rows.select(*READING_COLUMNS), distinct)


HEARTBEAT_COLUMNS = [
    "seq", "device_name", "ts", "ip_address", "uptime_seconds", "wifi_rssi", "free_heap_bytes",
    "min_free_heap_bytes", "restart_reason", "mqtt_connected", "last_sensor_read_ok",
]


def with_heartbeat(routed: DataFrame) -> DataFrame:
    """Strict heartbeat fields: integers and booleans typed, absent or null give 0 / false.

    As in :func:`with_reading`, fields are looked up once per row, and only in heartbeats.
    """
    o = F.when(F.col("to_health"), F.col("_lobj"))
    ints = {c: F.col(f"_f_{c}") for c in ("uptime_seconds", "wifi_rssi", "free_heap_bytes", "min_free_heap_bytes")}
    bools = {c: F.col(f"_f_{c}") for c in ("mqtt_connected", "last_sensor_read_ok")}
    fields = ["device_name", "ip_address", "timestamp", "restart_reason", *ints, *bools]
    picked = _materialise_aliased(routed, *[o[c.replace("_", "")].alias(f"_f_{c}") for c in fields])
    dev, ip, ts, reason_v = (F.col(f"_f_{c}") for c in fields[:4])
    int_val = {k: F.coalesce(J.integer(J.present(v)), F.lit(0)) for k, v in ints.items()}
    ok = [_str_ok(dev), _str_ok(ip), _str_ok(reason_v), _ts_ok(ts)]
    ok += [J.is_absent_or_null(v) | (J.is_integer(v) & J.integer(v).isNotNull()) for v in ints.values()]
    ok += [J.is_absent_or_null(v) | J.is_boolean(v) for v in bools.values()]
    ok += [int_val["uptime_seconds"] >= 0, int_val["wifi_rssi"].between(-(2**31), 2**31 - 1)]
    device_name = F.coalesce(_opt_text(dev), F.lit(""))
    reason = (
        _parse_reason(strict=True)
        .when(~_all(*[F.coalesce(c, F.lit(False)) for c in ok]), F.lit(BAD_FIELD))
        .when(is_blank(device_name), F.lit(MISSING_DEVICE))
    )
    return _materialise_aliased(
        picked,
        device_name.alias("device_name"),
        _event_ts(ts).alias("ts"),
        _opt_text(ip).alias("ip_address"),
        int_val["uptime_seconds"].alias("uptime_seconds"),
        F.when(int_val["wifi_rssi"].between(-(2**31), 2**31 - 1), int_val["wifi_rssi"])
        .cast("int")
        .alias("wifi_rssi"),
        int_val["free_heap_bytes"].alias("free_heap_bytes"),
        int_val["min_free_heap_bytes"].alias("min_free_heap_bytes"),
        F.coalesce(_opt_text(reason_v), F.lit("")).alias("restart_reason"),
        *[
            F.coalesce(F.try_variant_get(J.present(v), "$", "boolean"), F.lit(False)).alias(k)
            for k, v in bools.items()
        ],
        reason.alias("reason"),
    ).drop(*[f"_f_{c}" for c in fields])


def _health_candidates(raw: DataFrame) -> DataFrame:
    routed = with_route(parse_feed(raw))
    return routed.where(F.col("to_health") | F.col("_obj").isNull() | F.col("_doc").isNull())


def decode_heartbeats(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Strictly decoded heartbeats (blank device names included; the device join drops them)."""
    rows = with_heartbeat(_health_candidates(raw)).where(
        F.col("reason").isNull() | (F.col("reason") == MISSING_DEVICE)
    )
    return _distinct(rows.select(*HEARTBEAT_COLUMNS, "ingest_ts"), distinct)


# ---------------------------------------------------------------- lenient scoring decoder

SCORING_COLUMNS = [
    "seq", "device_name", "sensor_type", "value", "ts", "ip_address", "sensor_id", "sensor_name",
]


def _lenient_value(v: Column) -> Column:
    return (
        F.when(J.is_boolean(v), F.try_variant_get(v, "$", "boolean").cast("double"))
        .when(J.is_number(v), J.number(v))
        .when(J.is_string(v), J.numeric_text(J.text(v)))
    )


def with_scoring(routed: DataFrame) -> DataFrame:
    """Lenient reading for the anomaly model: camelCase, then PascalCase keys.

    Field lookups, then the converted value, time and name, are each evaluated once per
    row (``materialise``) before the rules that refer to them several times.
    """
    o = F.col("_obj")

    def get(name: str) -> Column:
        return J.pick(o, *J.camel_pascal(name))

    picked = _materialise_aliased(
        routed,
        get("value").alias("_f_value"), get("deviceName").alias("_f_device"), get("sensorType").alias("_f_type"),
        get("timestamp").alias("_f_ts"), get("ipAddress").alias("_f_ip"), get("sensorId").alias("_f_sid"),
        get("sensorName").alias("_f_sname"),
    )
    ts = F.col("_f_ts")
    ts_text = F.when(J.is_string(ts), J.text(ts))
    no_ts = ts.isNull() | (ts_text == "")
    dev = F.col("_f_device")
    st_text = J.text(F.col("_f_type"))
    converted = _materialise_aliased(
        picked,
        F.when(J.is_string(dev), J.text(dev)).alias("device_name"),
        F.when(F.coalesce(st_text, F.lit("")) == "", F.lit("unknown")).otherwise(st_text).alias("sensor_type"),
        _lenient_value(F.col("_f_value")).alias("value"),
        F.when(no_ts, F.col("ingest_ts")).otherwise(J.iso_timestamp(ts_text)).alias("ts"),
        J.text(F.col("_f_ip")).alias("ip_address"),
        J.text(F.col("_f_sid")).alias("sensor_id"),
        J.text(F.col("_f_sname")).alias("sensor_name"),
    )
    reason = (
        _parse_reason(strict=False)
        .when(~F.coalesce(J.is_finite(F.col("value")), F.lit(False)), F.lit(BAD_FIELD))
        .when(F.col("ts").isNull(), F.lit(BAD_FIELD))
        .when(F.coalesce(F.col("device_name"), F.lit("")) == "", F.lit(MISSING_DEVICE))
    )
    fields = [c for c in picked.columns if c.startswith("_f_")]
    return _materialise_aliased(converted, reason.alias("reason")).drop(*fields)


def _scoring_candidates(raw: DataFrame) -> DataFrame:
    routed = with_route(parse_feed(raw))
    return routed.where(F.col("to_scoring") | F.col("_obj").isNull() | F.col("_doc").isNull())


def decode_scoring_input(raw: DataFrame, distinct: bool = True) -> DataFrame:
    rows = with_scoring(_scoring_candidates(raw)).where(F.col("reason").isNull())
    return _distinct(rows.select(*SCORING_COLUMNS, "ingest_ts"), distinct)


# ---------------------------------------------------------------- alerts

ALERT_COLUMNS = [
    "seq", "device_id", "device_name", "sensor_id", "sensor_name", "sensor_type", "severity",
    "title", "message", "value", "threshold", "ip_address", "ts",
]


def normalise_severity(s: Column) -> Column:
    """critical/error/high -> critical; info/low -> info; anything else -> warning."""
    k = F.lower(key_text(s))
    return (
        F.when(k.isin("critical", "error", "high"), F.lit("critical"))
        .when(k.isin("info", "low"), F.lit("info"))
        .otherwise(F.lit("warning"))
    )


def _id_text(v: Column) -> Column:
    """Ids sent as text or as JSON numbers, as text (numbers rendered as integers)."""
    return (
        F.when(J.is_string(v), J.text(v))
        .when(J.is_integer(v), J.integer(v).cast("string"))
        .when(J.is_number(v), J.number(v).cast("bigint").cast("string"))
    )


def with_alert(parsed: DataFrame) -> DataFrame:
    o = F.col("_lobj")
    keys = [
        "deviceid", "devicename", "sensorid", "sensorname", "sensortype", "severity", "title",
        "message", "value", "threshold", "ipaddress", "timestamp",
    ]
    f = {k: o[k] for k in keys}

    def id_ok(v: Column) -> Column:
        return J.is_absent_or_null(v) | J.is_string(v) | J.is_number(v)

    def num_ok(v: Column) -> Column:
        return J.is_absent_or_null(v) | (J.is_number(v) & J.is_finite(J.number(v)))

    ok = [id_ok(f["deviceid"]), id_ok(f["sensorid"]), num_ok(f["value"]), num_ok(f["threshold"])]
    ok += [
        _str_ok(f[k])
        for k in ("devicename", "sensorname", "sensortype", "severity", "title", "message", "ipaddress")
    ]
    ok.append(_ts_ok(f["timestamp"]))
    device_name, message, title = (_opt_text(f[k]) for k in ("devicename", "message", "title"))
    reason = (
        _parse_reason(strict=True)
        .when(~_all(*[F.coalesce(c, F.lit(False)) for c in ok]), F.lit(BAD_FIELD))
        .when(is_blank(device_name), F.lit(MISSING_DEVICE))
        .when(is_blank(message), F.lit(MISSING_MESSAGE))
    )
    return _materialise_aliased(
        parsed,
        _id_text(f["deviceid"]).alias("device_id"),
        device_name.alias("device_name"),
        _id_text(f["sensorid"]).alias("sensor_id"),
        _opt_text(f["sensorname"]).alias("sensor_name"),
        _opt_text(f["sensortype"]).alias("sensor_type"),
        normalise_severity(_opt_text(f["severity"])).alias("severity"),
        F.when(is_blank(title), F.lit("Anomaly detected")).otherwise(title).alias("title"),
        message.alias("message"),
        J.number(J.present(f["value"])).alias("value"),
        J.number(J.present(f["threshold"])).alias("threshold"),
        _opt_text(f["ipaddress"]).alias("ip_address"),
        _event_ts(f["timestamp"]).alias("ts"),
        reason.alias("reason"),
    )


def decode_alerts(alert_raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Alerts with a non-blank device name and message, severity normalised."""
    rows = with_alert(parse_feed(alert_raw)).where(F.col("reason").isNull())
    return _distinct(rows.select(*ALERT_COLUMNS, "ingest_ts"), distinct)


# ---------------------------------------------------------------- every branch in one pass

#: Per branch: what reads a message's fields, and the column that routes messages to it.
BRANCHES = {
    "storage": (with_reading, "to_storage"),
    "health": (with_heartbeat, "to_health"),
    "scoring": (with_scoring, "to_scoring"),
}


def read_branches(raw: DataFrame, *branches: str) -> DataFrame:
    """Every message once and parsed once, with a struct for each of ``branches``.

    The struct holds the fields that the branch reads and the ``reason`` why it drops the message,
    or is null where the branch doesn't look at it.  A message that cannot be routed (not JSON, not an
    object) counts for every branch; a non-text messageType routes nowhere.
    """
    out = with_route(parse_feed(raw))
    parsed = out.columns
    for name in branches:
        add_fields, route = BRANCHES[name]
        read = add_fields(out)
        fields = F.struct(*[c for c in read.columns if c not in out.columns])
        looks = F.when(F.col(route) | F.col("_obj").isNull(), fields)
        out = _materialise_aliased(read, looks.alias(name)).select(*out.columns, name)
    return out.drop(*[c for c in parsed if c not in raw.columns])


def kept(branch: str) -> Column:
    """Whether a branch of :func:`read_branches` keeps the message, if its device is registered."""
    reason = F.col(f"{branch}.reason")
    return F.col(branch).isNotNull() & (reason.isNull() | (reason == MISSING_DEVICE))


# ---------------------------------------------------------------- quarantine

REJECT_COLUMNS = ["source", "seq", "branch", "reason", "payload"]


def branch_rejects(raw: DataFrame, known_names: DataFrame, branches: tuple[str, ...] = tuple(BRANCHES)) -> DataFrame:
    """Every (seq, branch) that a branch drops, with the first reason that applies.

    ``known_names`` holds the registered ``device_name`` values (one row per name); the scoring
    branch takes unregistered devices too.  ``arrival_date`` is the UTC date of arrival.
    """
    return rejects_of(read_branches(raw, *branches), known_names, branches)


def rejects_of(read: DataFrame, known_names: DataFrame, branches: tuple[str, ...] = tuple(BRANCHES)) -> DataFrame:
    """:func:`branch_rejects` of messages that :func:`read_branches` has read already."""
    looks = [
        F.when(F.col(b).isNotNull(), F.struct(F.lit(b).alias("branch"), F.col(f"{b}.device_name").alias("device_name"), F.col(f"{b}.reason").alias("reason")))
        for b in branches
    ]
    seen = read.select("seq", "ingest_ts", "payload", F.inline(F.array_compact(F.array(*looks)))).where(
        F.col("reason").isNotNull() | (F.col("branch") != "scoring")
    )
    names = known_names.select(F.col("device_name").alias("_known")).distinct()
    unknown = F.col("_known").isNull()
    joined = seen.join(names, seen["device_name"] == names["_known"], "left")
    reason = F.coalesce(F.col("reason"), F.when(unknown, F.lit(UNKNOWN_DEVICE)))
    return joined.select(
        F.lit("raw").alias("source"), "seq", "branch", reason.alias("reason"), "payload", utc_date(F.col("ingest_ts")).alias("arrival_date")
    ).where(F.col("reason").isNotNull())


def alert_rejects(alert_raw: DataFrame) -> DataFrame:
    """Alerts that cannot be decoded, as :func:`branch_rejects` gives them."""
    return with_alert(parse_feed(alert_raw)).where(F.col("reason").isNotNull()).select(
        F.lit("alert").alias("source"), "seq", F.lit("alert").alias("branch"), "reason", "payload",
        utc_date(F.col("ingest_ts")).alias("arrival_date"),
    )


def rejected_messages(
    raw: DataFrame, alert_raw: DataFrame | None, devices: DataFrame, branches: tuple[str, ...] = tuple(BRANCHES)
) -> DataFrame:
    """Quarantine rows: one per (source, seq, branch) that the branch drops."""
    names = devices.where(F.col("device_name").isNotNull()).select("device_name")
    rejects = branch_rejects(raw, names, branches)
    return (rejects.unionByName(alert_rejects(alert_raw)) if alert_raw is not None else rejects).distinct()
