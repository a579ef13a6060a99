"""Harmonise trip CSV layouts into the typed raw trip row.

The steps run in this order, all by column name so a file's column order
never matters:

1. ``normalize_headers``  lower-case and strip header names
2. ``harmonize``          map legacy names to current ones when the current
                          column is absent (a column-level rule, not a per-row
                          coalesce)
3. ``recode_rider``       lower-case rider type; subscriber -> member,
                          customer -> casual; NULL stays NULL
4. time and coordinate parsing (lenient, bad values become NULL)
5. ``duration_seconds``   whole seconds, truncated toward zero, 0 if a time
                          is missing
6. absent columns are added as typed NULLs, in a fixed order
7. ``trip_id``            content-derived MD5 key
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from velovault.functions.hashing import trip_id
from velovault.functions.parsing import parse_decimal, parse_trip_time

# Legacy header -> current header, applied in this order. Spaced names are
# the legacy export headers as written; underscored names are the same headers
# after spaces were replaced.
TRIP_HEADER_ALIASES = (
    ("starttime", "started_at"),
    ("stoptime", "ended_at"),
    ("start station id", "start_station_id"),
    ("end station id", "end_station_id"),
    ("start station name", "start_station_name"),
    ("end station name", "end_station_name"),
    ("start station latitude", "start_lat"),
    ("start station longitude", "start_lng"),
    ("end station latitude", "end_lat"),
    ("end station longitude", "end_lng"),
    ("start_station_latitude", "start_lat"),
    ("start_station_longitude", "start_lng"),
    ("end_station_latitude", "end_lat"),
    ("end_station_longitude", "end_lng"),
    ("usertype", "member_casual"),
    ("bikeid", "rideable_type"),
)

# Rider type recoding after lower-casing: legacy value -> current value.
RIDER_TYPE_RECODE = (("subscriber", "member"), ("customer", "casual"))

RAW_TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("start_station_id", StringType()),
        StructField("start_station_name", StringType()),
        StructField("end_station_id", StringType()),
        StructField("end_station_name", StringType()),
        StructField("start_lat", DoubleType()),
        StructField("start_lng", DoubleType()),
        StructField("end_lat", DoubleType()),
        StructField("end_lng", DoubleType()),
        StructField("member_casual", StringType()),
        StructField("rideable_type", StringType()),
        StructField("duration_seconds", IntegerType()),
        StructField("source_file", StringType()),
    ]
)
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and strip every column name; inner spaces stay."""
    return df.toDF(*[c.lower().strip() for c in df.columns])


def harmonize(df: DataFrame, aliases=TRIP_HEADER_ALIASES) -> DataFrame:
    """Copy each legacy column to its current name when that name is absent."""
    present = set(df.columns)
    added = []
    for legacy, current in aliases:
        if legacy in present and current not in present:
            added.append(F.col(f"`{legacy}`").alias(current))
            present.add(current)
    return df.select("*", *added) if added else df


def recode_rider(c) -> F.Column:
    """Lower-case the rider type and map legacy values to current ones."""
    low = F.lower(F.col(c) if isinstance(c, str) else c)
    out = low
    for legacy, current in reversed(RIDER_TYPE_RECODE):
        out = F.when(low == legacy, F.lit(current)).otherwise(out)
    return out


def normalise_trips(df: DataFrame, aliases=TRIP_HEADER_ALIASES, keep_raw: bool = False) -> DataFrame:
    """One typed raw trip row per input row, repeated rows kept.

    ``df`` holds CSV rows as text under their file headers plus
    ``source_file``. With ``keep_raw`` the original started/ended/coordinate
    text is carried as ``raw_*`` columns for validation.
    """
    df = harmonize(normalize_headers(df), aliases)
    cols = set(df.columns)

    def text(name):
        return F.col(f"`{name}`").cast("string") if name in cols else F.lit(None).cast("string")

    started = parse_trip_time(text("started_at"))
    ended = parse_trip_time(text("ended_at"))
    typed = df.select(
        started.alias("started_at"),
        ended.alias("ended_at"),
        *[text(c).alias(c) for c in ("start_station_id", "start_station_name", "end_station_id", "end_station_name")],
        *[parse_decimal(text(c)).alias(c) for c in COORDINATES],
        recode_rider(text("member_casual")).alias("member_casual"),
        text("rideable_type").alias("rideable_type"),
        text("source_file").alias("source_file"),
        *(
            [text("started_at").alias("raw_started_at"), text("ended_at").alias("raw_ended_at")]
            + [text(c).alias(f"raw_{c}") for c in COORDINATES]
            if keep_raw
            else []
        ),
    )
    typed = typed.withColumn(
        "duration_seconds",
        F.coalesce(F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")), F.lit(0)).cast("int"),
    ).withColumn(
        "trip_id",
        trip_id("started_at", "ended_at", "start_station_id", "end_station_id", "member_casual", "rideable_type"),
    )
    extra = [c for c in typed.columns if c.startswith("raw_")]
    return typed.select(*RAW_TRIP_COLUMNS, *extra)


def normalise_trip_layouts(frames: list[DataFrame], keep_raw: bool = False) -> DataFrame:
    """Normalise several layouts and union them by name."""
    out = None
    for frame in frames:
        n = normalise_trips(frame, keep_raw=keep_raw)
        out = n if out is None else out.unionByName(n)
    return out
