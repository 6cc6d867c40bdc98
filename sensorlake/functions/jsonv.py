"""JSON access through Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json``; broken text and objects with a repeated
key give null.  An object is read as ``map<string, variant>``; a JSON null inside it is a
VOID variant, not a SQL null, so every accessor below separates *absent* (SQL null),
*JSON null* and typed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_NUMERIC_TEXT = r"(?U)^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse(text: Column) -> Column:
    return F.try_parse_json(text)


def as_object(doc: Column) -> Column:
    """The JSON object as ``map<string, variant>``, null for anything else."""
    return doc.try_cast("map<string,variant>")


def as_array(doc: Column) -> Column:
    return doc.try_cast("array<variant>")


def keys_lower(obj: Column) -> Column:
    """The object's keys lower-cased, in the order of its values; the functions below look them up."""
    return F.transform(F.map_keys(obj), F.lower)


def lower_keys(obj: Column, keys: Column) -> Column:
    """The object under its ``keys_lower``; null when that would merge two keys."""
    once = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(once, F.map_from_arrays(keys, F.map_values(obj)))


def first_ci(obj: Column, keys: Column, lower_name: str) -> Column:
    """First value whose key equals ``lower_name`` ignoring case (works with duplicates); ``keys`` are its ``keys_lower``."""
    return F.get(F.map_values(obj), F.array_position(keys, lower_name).cast("int") - 1)


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True for a JSON null (VOID), false for absent or any other value."""
    return v.isNotNull() & F.is_variant_null(v)


def is_absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def present(v: Column) -> Column:
    """The value unless it is absent or JSON null."""
    return F.when(~is_absent_or_null(v), v)


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(
        t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False)
    )


def is_integer(v: Column) -> Column:
    return F.coalesce(vtype(v).isin(*INTEGER_TYPES), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(vtype(v) == "BOOLEAN", F.lit(False))


def text(v: Column) -> Column:
    """String value of a JSON string (or the text form of a scalar)."""
    return F.try_variant_get(v, "$", "string")


def number(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def integer(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def iso_timestamp(s: Column) -> Column:
    """ISO-8601 date-time text with a zone as a timestamp; null when it does not parse."""
    return F.when(s.rlike(_ISO_TS), F.try_to_timestamp(s))


def numeric_text(s: Column) -> Column:
    """A number written as text (Python ``float`` syntax, no units) as double."""
    return F.when(s.rlike(_NUMERIC_TEXT), strip_ws(s).try_cast("double"))


def strip_ws(s: Column) -> Column:
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def pick(obj: Column, *keys: str) -> Column:
    """First key, in the order given, whose value is present and not JSON null."""
    return F.coalesce(*[present(obj[k]) for k in keys])


def camel_pascal(name: str) -> tuple[str, str]:
    return name, name[0].upper() + name[1:]
