"""Lenient and strict parsing of landed text.

Trip CSV values are parsed leniently: a value that cannot be read becomes
NULL (and ``validate_trip_rows`` reports it). Feed documents are cast
strictly: a present value that cannot be cast fails the job through
``raise_error``, independent of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted trip time layouts: ISO-like with an optional fraction of up to nine
# digits, and the US month/day/year layout with optional seconds.
TRIP_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]", "M/d/yyyy H:mm[:ss]")

# Decimal numbers; a plain cast would also read type suffixes and hexadecimal text.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Text accepted by the strict boolean cast of feed values.
BOOLEAN_TEXT = ("true", "false", "1", "0")

# Poll directory names such as 20240104T210000Z.
SNAPSHOT_NAME_FORMAT = "yyyyMMdd'T'HHmmss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c) -> Column:
    """Empty text to NULL."""
    return F.nullif(_col(c), F.lit(""))


def parse_trip_time(c) -> Column:
    """Parse a trip time as a UTC instant; anything else gives NULL."""
    col = _col(c)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in TRIP_TIME_FORMATS])


def parse_decimal(c) -> Column:
    """Parse decimal text as double; anything else, or a value beyond double, gives NULL."""
    text = _col(c)
    d = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def _strict(c, target: str, label: str) -> Column:
    col = _col(c)
    cast = col.try_cast(target)
    return F.when(col.isNull(), F.lit(None).cast(target)).when(
        cast.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot cast to {label}: "), col)).cast(target),
    ).otherwise(cast)


def strict_int(c) -> Column:
    """Cast text to int; NULL stays NULL, bad text fails the job."""
    return _strict(c, "int", "int")


def strict_long(c) -> Column:
    return _strict(c, "bigint", "bigint")


def strict_double(c) -> Column:
    return _strict(c, "double", "double")


def strict_boolean(c) -> Column:
    """Cast ``true``, ``false``, ``1`` or ``0`` (any case) to boolean."""
    col = _col(c)
    low = F.lower(F.trim(col))
    return F.when(col.isNull(), F.lit(None).cast("boolean")).when(
        low.isin(*BOOLEAN_TEXT), low.isin("true", "1")
    ).otherwise(F.raise_error(F.concat(F.lit("cannot cast to boolean: "), col)).cast("boolean"))


def castable_int(c) -> Column:
    """True when text is NULL, empty, or casts to int."""
    col = _col(c)
    return col.isNull() | (col == "") | col.try_cast("int").isNotNull()


def castable_double(c) -> Column:
    col = _col(c)
    return col.isNull() | (col == "") | col.try_cast("double").isNotNull()


def castable_boolean(c) -> Column:
    col = _col(c)
    return col.isNull() | (col == "") | F.lower(F.trim(col)).isin(*BOOLEAN_TEXT)


def castable_long(c) -> Column:
    col = _col(c)
    return col.isNull() | (col == "") | col.try_cast("bigint").isNotNull()


def epoch_seconds_to_instant(c) -> Column:
    """Epoch seconds (number or numeric text) to a UTC instant."""
    seconds = _col(c).try_cast("double")
    return F.timestamp_seconds(F.floor(seconds).cast("bigint"))


def snapshot_name_to_instant(c) -> Column:
    """Poll directory name (``yyyyMMddTHHmmssZ``) to a UTC instant."""
    return F.try_to_timestamp(_col(c), F.lit(SNAPSHOT_NAME_FORMAT))


def is_json(c) -> Column:
    """True when the text is one JSON value with nothing behind it.

    The parser also takes strings in single quotes, so quotes outside of
    double-quoted strings are looked for separately.
    """
    doc = _col(c)
    one = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    bare = F.regexp_replace(doc, r'"(?:[^"\\]++|\\.)*+"', "")
    return F.coalesce(F.get_json_object(doc, "$").isNotNull() & one & ~F.contains(bare, F.lit("'")), F.lit(False))


def seconds_between(start, end) -> Column:
    """Fractional seconds from ``start`` to ``end``; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1e6)


def minutes_between(start, end) -> Column:
    """Fractional seconds between the instants, divided by 60."""
    return seconds_between(start, end) / F.lit(60.0)


def lenient_int(c) -> Column:
    """Text to int, NULL when empty or not an int."""
    return nullif_empty(c).try_cast("int")


def lenient_double(c) -> Column:
    return nullif_empty(c).try_cast("double")


def lenient_boolean(c) -> Column:
    """``true``, ``false``, ``1`` or ``0`` (any case) to boolean, else NULL."""
    low = F.lower(F.trim(_col(c)))
    return F.when(low.isin(*BOOLEAN_TEXT), low.isin("true", "1"))


def snapshot_label(c) -> Column:
    """A UTC instant as a sortable poll directory name, ``yyyyMMddTHHmmssZ``."""
    return F.date_format(_col(c), SNAPSHOT_NAME_FORMAT)
