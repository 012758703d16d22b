"""Column helpers for reading the loosely typed values that devices send.

Documents are written by a browser client, so fields follow JavaScript rules:
``x || default`` replaces missing, null, ``""``, ``0`` and ``false`` alike, and
``parseFloat`` reads the longest leading number of a text.  Fields are parsed
as VARIANT so that the number ``0`` (falsy) and the text ``"0"`` (truthy) stay
apart.  Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
_LEADING_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"
_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def vtype(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), BOOLEAN, VOID, OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(v)


def vtext(v: Column) -> Column:
    """Text of a variant: a string's content, a number or boolean as written, JSON for objects and arrays."""
    return v.cast("string")


def is_truthy(v: Column) -> Column:
    """JavaScript truthiness of a variant field; a missing field (SQL null) is falsy."""
    t = vtype(v)
    s = vtext(v)
    falsy = (
        v.isNull()
        | (t == F.lit("VOID"))
        | ((t == F.lit("STRING")) & (s == F.lit("")))
        | ((t == F.lit("BOOLEAN")) & (s == F.lit("false")))
        | (t.rlike(_NUMERIC_TYPES) & (s.try_cast("double") == F.lit(0.0)))
    )
    return ~F.coalesce(falsy, F.lit(True))


def js_or(v: Column, default) -> Column:
    """``v || default`` as text: the value when truthy, else the default (a literal or column)."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.when(is_truthy(v), vtext(v)).otherwise(d)


def js_opt(v: Column) -> Column:
    """``v || null`` as text."""
    return F.when(is_truthy(v), vtext(v))


def js_is_true(v: Column) -> Column:
    """True only for the JSON boolean true."""
    return F.coalesce((vtype(v) == F.lit("BOOLEAN")) & (vtext(v) == F.lit("true")), F.lit(False))


def js_not_false(v: Column) -> Column:
    """False only for the JSON boolean false; anything else, missing included, is true."""
    return ~F.coalesce((vtype(v) == F.lit("BOOLEAN")) & (vtext(v) == F.lit("false")), F.lit(False))


def leading_number(v: Column, dtype: str = "decimal(10,2)") -> Column:
    """``parseFloat``: a JSON number as is; a text by its longest leading decimal number; else null."""
    t = vtype(v)
    from_text = F.regexp_extract(vtext(v), _LEADING_NUMBER, 1)
    from_text = F.when(from_text != F.lit(""), from_text.try_cast(dtype))
    return F.when(t.rlike(_NUMERIC_TYPES), vtext(v).try_cast(dtype)).when(t == F.lit("STRING"), from_text)


def leading_int(v: Column) -> Column:
    """``parseInt``: a JSON number truncated; a text by its leading integer; else null."""
    t = vtype(v)
    from_number = vtext(v).try_cast("double").try_cast("int")
    digits = F.regexp_extract(vtext(v), r"^\s*([+-]?[0-9]+)", 1)
    from_text = F.when(digits != F.lit(""), digits.try_cast("int"))
    return F.when(t.rlike(_NUMERIC_TYPES), from_number).when(t == F.lit("STRING"), from_text)


def ymd_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; anything else, impossible dates included, is null."""
    return F.when(text.rlike(_YMD), F.try_to_date(text, "yyyy-MM-dd"))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant ('2025-01-18T07:03:05.585Z', offsets allowed) as a timestamp, else null.

    The shape check comes first because Spark's cast also accepts words such as
    'yesterday' and 'now', which would make the result depend on the wall clock.
    """
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?$"), text.try_cast("timestamp"))


def epoch_or_iso(v: Column) -> Column:
    """A time sent either as epoch milliseconds (number or digits) or as an ISO-8601 text."""
    t = vtype(v)
    s = vtext(v)
    millis = F.when(t.rlike(_NUMERIC_TYPES) | s.rlike(r"^-?[0-9]+$"), s.try_cast("double").try_cast("bigint"))
    return F.when(millis.isNotNull(), F.timestamp_millis(millis)).otherwise(
        F.when(t == F.lit("STRING"), iso_instant(s))
    )


def json_array_len(text: Column) -> Column:
    """Length of a JSON array text; null for anything that is not an array."""
    v = F.try_parse_json(text)
    return F.when(vtype(v).startswith("ARRAY"), F.json_array_length(text))


def decode_once(v: Column) -> Column:
    """JSON text of a variant, where a string holding a JSON array or object is replaced by that JSON.

    Devices sometimes encode a nested document twice; this undoes one layer and
    leaves every other value, plain strings included, as JSON text.
    """
    inner = F.try_parse_json(vtext(v))
    inner_type = vtype(inner)
    nested = (vtype(v) == F.lit("STRING")) & (inner_type.startswith("ARRAY") | inner_type.startswith("OBJECT"))
    return F.when(F.coalesce(nested, F.lit(False)), F.to_json(inner)).otherwise(F.to_json(v))
