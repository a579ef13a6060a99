"""Column expressions: hashing, parsing and distances."""

from velovault.functions.geo import haversine_km
from velovault.functions.hashing import hash_diff, hash_key, link_key, render_double, render_utc_instant, trip_id
from velovault.functions.parsing import (
    epoch_seconds_to_instant,
    is_json,
    minutes_between,
    nullif_empty,
    parse_decimal,
    parse_trip_time,
    seconds_between,
    snapshot_name_to_instant,
    strict_boolean,
    strict_double,
    strict_int,
    strict_long,
)

__all__ = [
    "epoch_seconds_to_instant",
    "hash_diff",
    "hash_key",
    "haversine_km",
    "is_json",
    "link_key",
    "minutes_between",
    "nullif_empty",
    "parse_decimal",
    "parse_trip_time",
    "render_double",
    "render_utc_instant",
    "seconds_between",
    "snapshot_name_to_instant",
    "strict_boolean",
    "strict_double",
    "strict_int",
    "strict_long",
    "trip_id",
]
