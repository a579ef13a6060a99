"""Content-derived keys of the vault and the trip table.

All hashes are lower-case hex MD5 digests computed by Spark's built-in
``md5`` so they stay inside whole-stage code generation.

- ``hash_key(x)``: hub key, MD5 of ``upper(trim(x))``; ``trim`` removes spaces
  only. NULL in, NULL out.
- ``link_key(a, b)``: ``hash_key`` of the two parent hash keys joined by ``-``.
  The parents' hex is therefore upper-cased before hashing and order matters.
- ``hash_diff(*cols)``: change hash of a satellite row, MD5 of the attributes
  rendered as text, NULL as the empty string, concatenated with no separator.
- ``trip_id(...)``: MD5 of six trip fields joined by ``|``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, FloatType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c) -> Column:
    """Hub hash key: MD5 of the upper-cased, space-trimmed text."""
    return F.md5(F.upper(F.trim(_col(c).cast("string"))))


def link_key(a, b) -> Column:
    """Link hash key over two business keys, in the given order."""
    return hash_key(F.concat(hash_key(a), F.lit("-"), hash_key(b)))


def render_double(c) -> Column:
    """Render a double as shortest round-trip text without a trailing ``.0``.

    ``40.75`` stays ``40.75``; ``-74.0`` becomes ``-74``.
    """
    return F.regexp_replace(_col(c).cast("string"), r"\.0$", "")


def render_text(c, data_type: DataType | None = None) -> Column:
    """Render a value as the text used inside change hashes."""
    col = _col(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return render_double(col)
    if isinstance(data_type, BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if isinstance(data_type, ArrayType):
        return F.array_join(col, ",")
    return col.cast("string")


def hash_diff(df_schema, cols, sep: str | None = None) -> Column:
    """Change hash over ``cols`` (names), each rendered by its type.

    ``df_schema`` is the schema of the frame the columns come from, so each
    value is rendered by its own type. With ``sep`` the parts are separated,
    which avoids ``('ab', 'c')`` and ``('a', 'bc')`` sharing a hash.
    """
    types = {f.name: f.dataType for f in df_schema.fields}
    parts = [F.coalesce(render_text(F.col(c), types.get(c)), F.lit("")) for c in cols]
    if sep is not None:
        return F.md5(F.concat_ws(sep, *parts))
    return F.md5(F.concat(*parts))


def render_utc_instant(c) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss[.ffffff]+00:00``.

    The fraction is six digits and omitted when it is zero. The session time
    zone must be UTC (see ``velovault.session.prepare``).
    """
    ts = _col(c)
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    micros = F.when(micros < 0, micros + F.lit(1_000_000)).otherwise(micros)
    fraction = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00:00"))


def trip_id(started_at, ended_at, start_station_id, end_station_id, member_casual, rideable_type) -> Column:
    """Content-derived trip id.

    MD5 of ``started_at|ended_at|start_station_id|end_station_id|member_casual|
    rideable_type``, times rendered by ``render_utc_instant``, NULL as ''.
    """
    parts = [
        render_utc_instant(started_at),
        render_utc_instant(ended_at),
        _col(start_station_id),
        _col(end_station_id),
        _col(member_casual),
        _col(rideable_type),
    ]
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))

