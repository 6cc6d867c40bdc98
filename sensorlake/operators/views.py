"""Dashboard state kept for every owner at once: device views, latest sensor values and
history, sensor cards, alert feeds and fleet scores.

Ordering conventions: sensor state and health go by arrival (``seq``, then ``pos``),
the alert feed by event time.  Top-k per key uses ``row_number() <= k``, which Spark plans
as a ``WindowGroupLimit`` that trims each key to k rows before the shuffle, so a hot owner
or sensor never ships its whole history to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.text import is_blank, key_text
from sensorlake.operators.enrich import join_registry
from sensorlake.operators.feed import DEFAULT_IP, DEFAULT_LOCATION, DEFAULT_STATUS, DEFAULT_TYPE
from sensorlake.operators.health import WAITING
from sensorlake.session import checkpointed

HISTORY_LENGTH = 12
ALERT_FEED_LENGTH = 30
MIN_BAR_LEVEL = 18
EMPTY_HISTORY = [0.0] * 6
NO_VALUE = "--"
LIVE_SENSOR_TYPE = "Live sensor"


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


# ---------------------------------------------------------------- registry in dashboard form


def first_sensor_fields(sensors: DataFrame) -> DataFrame:
    """Per device: the lowest sensor's location and the lowest sensor's non-blank IP."""
    with_ip = F.when(~is_blank(F.col("ip_address")), F.col("sensor_id"))
    return sensors.groupBy("device_id").agg(
        F.min_by("location", "sensor_id").alias("_location"),
        F.min_by("ip_address", with_ip).alias("_ip"),
        F.min(with_ip).alias("_ip_sensor"),
    ).select("device_id", "_location", F.when(F.col("_ip_sensor").isNotNull(), F.col("_ip")).alias("_ip"))


def device_view(devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each owned device as the dashboard lists it, with defaults for missing fields."""
    firsts = first_sensor_fields(sensors)
    return devices.where(F.col("user_id").isNotNull()).join(firsts, "device_id", "left").select(
        "user_id",
        F.col("device_id").cast("string").alias("id"),
        F.col("device_name").alias("name"),
        F.lit(DEFAULT_TYPE).alias("type"),
        F.coalesce("_location", F.lit(DEFAULT_LOCATION)).alias("location"),
        F.coalesce("_ip", F.lit(DEFAULT_IP)).alias("ip_address"),
        F.coalesce("device_status", F.lit(DEFAULT_STATUS)).alias("status"),
        F.col("device_id"),
    )


def device_aliases(devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every device under its id, name and IP keys (trimmed, lower-cased, non-empty).

    ``alias_rank`` is 0 for the id, 1 for the name and 2 for the IP.
    """
    firsts = first_sensor_fields(sensors)
    keyed = devices.join(firsts, "device_id", "left").select(
        "device_id", "user_id",
        F.posexplode(
            F.array(key_text(F.col("device_id").cast("string")), key_text(F.col("device_name")), key_text(F.col("_ip")))
        ).alias("alias_rank", "alias"),
    )
    return keyed.where(F.col("alias").isNotNull() & (F.col("alias") != ""))


def resolve_devices(feed: DataFrame, devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """Matches each feed row's device key to a device by id, name or IP; lowest device_id wins."""
    return resolve_with(feed, alias_winners(devices, sensors))


def alias_winners(devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """The device that each key stands for, with its owner."""
    return device_aliases(devices, sensors).groupBy("alias").agg(
        F.min("device_id").alias("device_id"), F.min_by("user_id", "device_id").alias("user_id")
    )


def resolve_with(feed: DataFrame, winners: DataFrame) -> DataFrame:
    """``resolve_devices`` against precomputed ``alias_winners``."""
    return join_registry(feed, winners, feed["device_key"] == winners["alias"]).drop("alias")


# ---------------------------------------------------------------- sensor state


#: A device key stands for one owner's device, so the owner can be looked up before or after.
SENSOR_KEYS = ["device_key", "sensor_key"]
SENSOR_FIELDS = ["seq", "pos", "label", "value_text", "value", "ts"]
OTHER, NUMERIC, FIRST = 0, 1, 2


def _sensor_keys(feed: DataFrame) -> list[str]:
    return ["user_id", *SENSOR_KEYS] if "user_id" in feed.columns else SENSOR_KEYS


def _ranked_arrivals(feed: DataFrame, n: int, first: bool) -> DataFrame:
    """The rows that decide each sensor's state: the ``n`` newest numeric ones, the ``n`` newest others and,
    if ``first`` is asked for, the first arrival once more.

    The limit runs per partition before the shuffle, so a hot sensor sends few rows, and copies of a
    row share its rank."""
    keys = _sensor_keys(feed)
    owned = feed.where(F.col("user_id").isNotNull()) if "user_id" in keys else feed
    kind = F.when(F.col("value").isNotNull(), F.lit(NUMERIC)).otherwise(F.lit(OTHER))
    role = F.explode(F.array(kind, F.lit(FIRST))) if first else kind
    rows = owned.select(*keys, *SENSOR_FIELDS, role.alias("_role"))
    sign = F.when(F.col("_role") == FIRST, F.lit(-1)).otherwise(F.lit(1))
    rank = Window.partitionBy(*keys, "_role").orderBy(F.desc(sign * F.col("seq")), F.desc(sign * F.col("pos")))
    ranked = rows.withColumn("_rn", F.dense_rank().over(rank)).where(F.col("_rn") <= n)
    return ranked.where((F.col("_role") != FIRST) | (F.col("_rn") == 1)).drop("_rn")


def sensor_state_rows(feed: DataFrame, n: int = HISTORY_LENGTH, first: bool = True) -> DataFrame:
    """The few rows of ``feed`` that :func:`sensor_state` depends on.

    Those of two sets of rows, put together, give those of both; so state can be kept piece by piece."""
    # with the role, copies are found where the rows were ranked
    rows = _ranked_arrivals(feed, n, first).distinct().drop("_role")
    return rows.distinct() if first else rows


def sensor_state(feed: DataFrame, n: int = HISTORY_LENGTH, first: bool = True) -> DataFrame:
    """Per device_key and sensor_key: last label, value text and time, and the values of the last ``n``
    numeric arrivals, oldest first.

    ``feed`` is flattened feed rows.  If they have a ``user_id``, it belongs to the key, and rows without an
    owner are dropped.  ``first_arrival`` (its seq and pos) is for card ordering; ``first=False`` spares it.
    """
    keys = _sensor_keys(feed)
    order = F.struct("seq", "pos")
    role = F.col("_role")
    numeric = F.collect_set(F.when(role == NUMERIC, F.struct("seq", "pos", "value")))
    state = _ranked_arrivals(feed, n, first).groupBy(*keys).agg(
        F.max_by(F.struct("label", "value_text", "ts"), F.when(role != FIRST, order)).alias("_last"),
        F.transform(F.array_sort(numeric), lambda s: s["value"]).alias("history"),
        *([F.min(F.when(role == FIRST, order)).alias("first_arrival")] if first else []),
    )
    return state.select(*keys, "_last.label", "_last.value_text", "_last.ts", "history", *(["first_arrival"] if first else []))


def scale_history(state: DataFrame) -> DataFrame:
    """Min-max scales each history to bar levels: at least 18, at most 100."""
    h = F.col("history")
    lo = F.least(F.array_min(h), F.lit(0.0))
    hi = F.greatest(F.array_max(h), F.lit(1.0))
    levels = F.transform(
        h, lambda v: F.greatest(F.lit(MIN_BAR_LEVEL), round_half_up((v - lo) / (hi - lo) * 100).cast("int"))
    )
    return state.select("user_id", "device_key", "sensor_key", levels.cast("array<int>").alias("levels"))


# ---------------------------------------------------------------- sensor cards


def sensor_cards(devices: DataFrame, sensors: DataFrame, state: DataFrame) -> DataFrame:
    """Per device: a card per registered sensor with its latest reading, then cards for live
    readings no registered sensor claims; ``card_pos`` orders them newest first."""
    aliases = device_aliases(devices, sensors)
    # Merge the device's state under its id, name and IP: the later alias wins per key, and
    # merge order is the first alias holding the key, then first arrival.
    st = state.join(aliases, (state["user_id"] == aliases["user_id"]) & (state["device_key"] == aliases["alias"])).select(
        "device_id", "sensor_key", "alias_rank", "label", "value_text", "ts", "history", "first_arrival"
    )
    merged = st.groupBy("device_id", "sensor_key").agg(
        F.max_by(F.struct("label", "value_text", "ts", "history"), "alias_rank").alias("_s"),
        F.min(F.struct("alias_rank", "first_arrival")).alias("_order"),
    ).select("device_id", "sensor_key", "_s.*", "_order")
    # The merged state (one row per device and sensor key) feeds three lookups below;
    # checkpointing it computes the feed once instead of once per lookup.
    merged = checkpointed(merged)

    reg = sensors.select(
        "device_id", "sensor_id", "name", "sensor_type",
        F.array_distinct(F.filter(F.array(
            key_text(F.col("sensor_id").cast("string")), key_text(F.col("name")), key_text(F.col("sensor_type")),
            key_text(F.concat_ws("-", F.coalesce("name", F.lit("")), F.coalesce("sensor_type", F.lit("")))),
        ), lambda k: k.isNotNull() & (k != ""))).alias("_keys"),
    )
    # Tier 1: a lookup key equals a state key (earliest key wins).
    by_key = reg.select("device_id", "sensor_id", F.posexplode("_keys").alias("_k", "sensor_key")).join(
        merged, ["device_id", "sensor_key"]
    ).groupBy("device_id", "sensor_id").agg(
        F.min_by(F.struct("sensor_key", "label", "value_text", "ts", "history"), "_k").alias("_hit")
    )
    # Tier 2: the first state row (in merge order) whose label matches the name or type.
    labels = F.explode(F.array_distinct(F.array(key_text(F.col("name")), key_text(F.col("sensor_type")))))
    labelled = reg.select("device_id", "sensor_id", labels.alias("_nlabel")).join(
        merged.withColumn("_nlabel", key_text(F.col("label"))), ["device_id", "_nlabel"]
    ).groupBy("device_id", "sensor_id").agg(
        F.min_by(F.struct("sensor_key", "label", "value_text", "ts", "history"), "_order").alias("_by_label")
    )
    cards = reg.join(by_key, ["device_id", "sensor_id"], "left").join(labelled, ["device_id", "sensor_id"], "left")
    hit = F.coalesce(F.col("_hit"), F.col("_by_label"))
    registered = cards.select(
        "device_id",
        F.lit(0).alias("_group"),
        F.struct(F.col("sensor_id").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("c")).alias("_within"),
        F.col("sensor_id"),
        F.get(F.col("_keys"), 0).alias("card_key"),
        F.coalesce(
            F.when(F.col("name") != "", F.col("name")), F.when(F.col("sensor_type") != "", F.col("sensor_type"))
        ).alias("label"),
        F.coalesce("sensor_type", F.lit("Sensor")).alias("type"),
        F.coalesce(hit["value_text"], F.lit(NO_VALUE)).alias("value_text"),
        F.coalesce(hit["ts"], F.lit(0).cast("timestamp")).alias("ts"),
        hit.isNotNull().alias("has_live_value"),
        F.when(F.size(hit["history"]) > 0, hit["history"]).otherwise(
            F.array(*[F.lit(x) for x in EMPTY_HISTORY])
        ).alias("history"),
    )
    # Unregistered-sensor label falls back to its position among the device's sensors.
    pos_w = Window.partitionBy("device_id").orderBy("sensor_id")
    registered = registered.withColumn(
        "label", F.coalesce("label", F.concat(F.lit("Sensor "), F.row_number().over(pos_w).cast("string")))
    )
    claimed_keys = registered.select("device_id", F.col("card_key").alias("sensor_key")).where(F.col("sensor_key").isNotNull())
    claimed_labels = registered.select("device_id", F.col("label").alias("_label"))
    live = (
        merged.join(claimed_keys, ["device_id", "sensor_key"], "left_anti")
        .join(claimed_labels, (merged["device_id"] == claimed_labels["device_id"]) & (merged["label"] == claimed_labels["_label"]), "left_anti")
        .join(devices.select("device_id"), "device_id")
    )
    # A live card also claims its label: of several readings with one label the first gets it.
    same_label = Window.partitionBy("device_id", "label").orderBy("_order", "sensor_key")
    live = live.withColumn("_nth", F.row_number().over(same_label)).where("_nth = 1 or label is null")
    live_cards = live.select(
        "device_id",
        F.lit(1).alias("_group"),
        F.struct(
            F.col("_order")["alias_rank"].cast("long").alias("a"), F.col("_order")["first_arrival"]["seq"].cast("long").alias("b"),
            F.col("_order")["first_arrival"]["pos"].cast("long").alias("c"),
        ).alias("_within"),
        F.lit(None).cast("long").alias("sensor_id"),
        F.col("sensor_key").alias("card_key"),
        "label",
        F.lit(LIVE_SENSOR_TYPE).alias("type"),
        "value_text",
        "ts",
        F.lit(True).alias("has_live_value"),
        F.when(F.size("history") > 0, F.col("history")).otherwise(F.array(*[F.lit(x) for x in EMPTY_HISTORY])).alias("history"),
    )
    all_cards = registered.unionByName(live_cards)
    order = Window.partitionBy("device_id").orderBy(F.desc("ts"), "_group", "_within", "card_key")
    return all_cards.withColumn("card_pos", F.row_number().over(order).cast("int")).select(
        "device_id", "card_pos", "sensor_id", "label", "type", "value_text", "ts", "has_live_value", "history"
    )


def device_summary(cards: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per device: sensor count, a label, the three newest cards as text, the newest time."""
    n_registered = sensors.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n_reg"))
    per_device = cards.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n_cards"),
        F.array_sort(F.collect_list(F.struct("card_pos", "label", "value_text", "ts"))).alias("_cards"),
    )
    first3 = F.slice(F.col("_cards"), 1, 3)
    return per_device.join(n_registered, "device_id", "left").select(
        "device_id",
        F.coalesce("_n_reg", "_n_cards").cast("long").alias("n_sensors"),
        F.when(F.col("_n_cards") == 1, F.col("_cards")[0]["label"]).otherwise(
            F.concat(F.col("_n_cards").cast("string"), F.lit(" sensors in view"))
        ).alias("label"),
        F.array_join(F.transform(first3, lambda c: F.concat(c["label"], F.lit(": "), c["value_text"])), " | ").alias("preview"),
        F.col("_cards")[0]["ts"].alias("newest_ts"),
    )


# ---------------------------------------------------------------- alert feed

ALERT_FEED_FIELDS = ["device_name", "sensor_id", "title", "message", "severity", "value", "ts", "seq"]


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Each owner's alerts once, as they last arrived: repeats agree in device, sensor, texts and millisecond."""
    key = [
        F.col("user_id"), F.col("device_name"), F.coalesce(F.col("sensor_id"), F.lit("")).alias("_sid"),
        F.col("title"), F.col("message"), F.unix_millis(F.col("ts")).alias("_ms"),
    ]
    last = F.max_by(F.struct(*ALERT_FEED_FIELDS), F.col("seq")).alias("_a")
    return alerts.where(F.col("user_id").isNotNull()).groupBy(*key).agg(last).select("user_id", "_a.*")


def alert_feed_rows(alerts: DataFrame, k: int = ALERT_FEED_LENGTH) -> DataFrame:
    """The few alerts that :func:`alert_feed` depends on, also once later ones are added.

    A repeat may move an alert within its millisecond but never out of it, so all alerts of the
    ``k``-th one's millisecond stay."""
    newest = Window.partitionBy("user_id").orderBy(F.desc(F.unix_millis("ts")))
    return distinct_alerts(alerts).withColumn("_rank", F.rank().over(newest)).where(F.col("_rank") <= k).drop("_rank")


def alert_feed(alerts: DataFrame, k: int = ALERT_FEED_LENGTH) -> DataFrame:
    """Per owner: de-duplicated alerts, the ``k`` newest by event time (later arrival first)."""
    newest = Window.partitionBy("user_id").orderBy(F.desc("ts"), F.desc("seq"))
    ranked = distinct_alerts(alerts).withColumn("rank", F.row_number().over(newest).cast("int")).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", *ALERT_FEED_FIELDS)


def alert_summary(feed: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per owner: feed anomalies, open alerts (plus flagged devices) and any critical."""
    per_owner = feed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_or(F.col("severity") == "critical").alias("_crit")
    )
    both = per_owner.join(fleet.select("user_id", "n_offline", "n_warning"), "user_id", "full")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    off = F.coalesce("n_offline", F.lit(0))
    return both.select(
        "user_id",
        n.alias("n_anomalies"),
        (n + F.coalesce("n_warning", F.lit(0)) + off).cast("long").alias("n_open"),
        (F.coalesce("_crit", F.lit(False)) | (off > 0)).alias("has_critical"),
    )


# ---------------------------------------------------------------- fleet health

HEALTHY_TONE_FROM, WARNING_TONE_FROM = 85, 60
OFFLINE_WEIGHT, WARNING_WEIGHT = 14, 6
FALLBACK_MIN, FALLBACK_MAX = 72, 99


def fleet_tone(score: Column) -> Column:
    return (
        F.when(score >= HEALTHY_TONE_FROM, F.lit("healthy"))
        .when(score >= WARNING_TONE_FROM, F.lit("warning"))
        .when(score.isNull(), F.lit("warning"))
        .otherwise(F.lit("critical"))
    )


def fleet_health(snapshots: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per owner: rounded mean of the given health snapshots' scores, or a fallback from
    status tones when the owner has none.  Pass one snapshot per device (``latest_health``)
    or one per alias (``latest_health_by_alias``) to weight by device or by alias."""
    means = snapshots.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.avg("score").alias("_mean"))
    joined = fleet.join(means, "user_id", "left")
    fallback = F.least(
        F.greatest(F.lit(100) - OFFLINE_WEIGHT * F.col("n_offline") - WARNING_WEIGHT * F.col("n_warning"), F.lit(FALLBACK_MIN)),
        F.lit(FALLBACK_MAX),
    )
    score = F.when(F.col("_mean").isNotNull(), round_half_up(F.col("_mean"))).otherwise(fallback).cast("int")
    return joined.select(
        "user_id", score.alias("score"), fleet_tone(score).alias("tone"),
        F.col("_mean").isNotNull().alias("from_heartbeats"),
    )


# ---------------------------------------------------------------- per-device lookups


def device_health(devices: DataFrame, by_alias: DataFrame, latest: DataFrame) -> DataFrame:
    """Each device's health looked up by id, then name, then the IP of its heartbeats."""
    ips = latest.select("device_id", key_text(F.col("ip_address")).alias("_ip"))
    keyed = devices.join(ips, "device_id", "left").select(
        "device_id", "user_id",
        F.posexplode(F.array(
            key_text(F.col("device_id").cast("string")), key_text(F.col("device_name")), F.col("_ip")
        )).alias("_rank", "_alias"),
    ).where(F.col("_alias").isNotNull() & (F.col("_alias") != ""))
    cand = by_alias.select(
        F.col("user_id").alias("_owner"), F.col("alias").alias("_alias"), "score", "state", "reasons"
    )
    hits = keyed.join(
        cand, keyed["user_id"].eqNullSafe(cand["_owner"]) & (keyed["_alias"] == cand["_alias"])
    ).groupBy("device_id").agg(F.min_by(F.struct("score", "state", "reasons"), "_rank").alias("_h"))
    out = devices.select("device_id", "user_id").join(hits, "device_id", "left")
    return out.select(
        "device_id", "user_id", F.col("_h.score").alias("score"), F.col("_h.state").alias("state"),
        F.coalesce(F.col("_h.reasons"), F.array(F.lit(WAITING))).alias("reasons"),
    )


def current_ip(devices: DataFrame, sensors: DataFrame, events: DataFrame) -> DataFrame:
    """Each device's IP: the last non-blank one seen on its events (by arrival time, then
    seq), else its lowest sensor's non-blank registered IP.

    ``events`` has ``device_id, ip_address, ingest_ts, seq, source``.
    """
    seen = events.where(~is_blank(F.col("ip_address"))).groupBy("device_id").agg(
        F.max_by(F.struct("ip_address", "source"), F.struct("ingest_ts", "seq", "source")).alias("_e")
    )
    firsts = first_sensor_fields(sensors)
    out = devices.select("device_id").join(seen, "device_id", "left").join(firsts, "device_id", "left")
    return out.select(
        "device_id",
        F.coalesce(F.col("_e.ip_address"), F.col("_ip")).alias("ip_address"),
        F.when(F.col("_e").isNotNull(), F.col("_e.source")).when(F.col("_ip").isNotNull(), F.lit("registry")).alias("source"),
    )

