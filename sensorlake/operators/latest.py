"""Latest-per-key views by arrival order (``seq``): health snapshots and their aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import key_text

LATEST_HEALTH_FIELDS = ["user_id", "device_name", "seq", "ts", "score", "state", "reasons", "ip_address"]


def latest_health(scored: DataFrame, by: str = "device") -> DataFrame:
    """Last health snapshot per device (``by="device"``) or per alias (``by="alias"``).

    ``scored`` is scored heartbeats with ``device_id`` and ``user_id`` attached.  Whole-row
    copies share a ``seq``, so they cannot change a ``max_by`` and need no de-duplication.
    """
    if by == "alias":
        return latest_health_by_alias(scored)
    snap = F.max_by(F.struct(*LATEST_HEALTH_FIELDS), F.col("seq"))
    return scored.groupBy("device_id").agg(snap.alias("_s")).select("device_id", "_s.*")


def health_aliases(scored: DataFrame) -> DataFrame:
    """Each scored heartbeat once per non-empty alias: device id, name and IP (trimmed, lower)."""
    aliases = F.array_distinct(
        F.filter(
            F.array(
                key_text(F.col("device_id").cast("string")),
                key_text(F.col("device_name")),
                key_text(F.col("ip_address")),
            ),
            lambda a: a.isNotNull() & (a != ""),
        )
    )
    return scored.select("*", F.explode(aliases).alias("alias"))


def latest_health_by_alias(scored: DataFrame) -> DataFrame:
    snap = F.max_by(F.struct("device_id", "seq", "score", "state", "reasons"), F.col("seq"))
    return (
        health_aliases(scored)
        .groupBy("user_id", "alias")
        .agg(snap.alias("_s"))
        .select("user_id", "alias", "_s.*")
    )
