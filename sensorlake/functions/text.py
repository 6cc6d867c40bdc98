"""Text expressions: blank tests, trimming and key normalisation.

Spark's ``trim`` removes only spaces, so trimming here uses the Unicode white-space
class, which also covers tabs and no-break spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_NOT_ALNUM = r"[^\p{L}\p{Nd}]"


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | c.rlike(_BLANK)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def key_text(c: Column) -> Column:
    """Trimmed, lower-cased text used to compare free-text keys."""
    return F.lower(strip(c))


def blank_to_null(c: Column) -> Column:
    return F.when(~is_blank(c), c)


def alnum_key(c: Column) -> Column:
    """Lower-cased text keeping only Unicode letters and digits; null counts as empty."""
    return F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), _NOT_ALNUM, "")
