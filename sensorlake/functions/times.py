"""Dates and times in UTC, whatever time zone the session shows them in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour that holds ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(HOUR_MICROS)))


def utc_text(ts: Column) -> Column:
    """ISO-8601 text with microseconds, such as ``2026-03-01T08:30:00.000000Z``."""
    micros = F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS))
    seconds = F.floor(micros / F.lit(1_000_000))
    clock = F.format_string(
        "T%02d:%02d:%02d.%06dZ",
        F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, micros % F.lit(1_000_000),
    )
    return F.when(ts.isNotNull(), F.concat(utc_date(ts).cast("string"), clock))
