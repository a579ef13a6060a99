"""Station and region history over every loaded snapshot.

The first-load vault keeps one version per change hash anywhere in a
satellite, so a return to an earlier value or a new region reusing a name is
lost. The models here order every element by (snapshot name, position in the
document) and record a version whenever a key's change hash differs from
that key's previous element, then publish:

- ``sat_station_history_per_key`` / ``sat_region_history_per_key``
- ``dim_station_current``   the newest attributes per station key
- ``dim_station_history``   versions with validity intervals
- ``fct_trips_current``     one fact row per staged trip (current dimension)
- ``fct_trips_point_in_time`` station attributes in force at start and end
- ``sat_station_status``    availability versions per station key

Per-key windows hold one station's elements, bounded by the number of polls.
The station-side tables are bounded by the station list times its versions
and are broadcast (after a size check) into the trip-side joins, so a very
busy station causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velovault.functions.hashing import hash_diff, hash_key
from velovault.functions.parsing import (
    epoch_seconds_to_instant,
    minutes_between,
    nullif_empty,
    snapshot_name_to_instant,
    strict_boolean,
    strict_double,
    strict_int,
    strict_long,
)
from velovault.operators.documents import region_elements, station_information_elements, station_status_elements
from velovault.operators.vault import changed_rows
from velovault.plans.vault import SAT_STATION_ATTRIBUTES

SAT_STATION_HISTORY_COLUMNS = [
    "h_station_hashkey", "station_id", "name", "lat", "lon", "station_type", "electric_bike_surcharge_waiver",
    "has_kiosk", "rental_methods", "load_dts", "record_source", "hash_diff",
]
SAT_REGION_HISTORY_COLUMNS = ["h_region_hashkey", "region_name", "load_dts", "record_source", "hash_diff"]
STATUS_ATTRIBUTES = [
    "num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled", "is_installed",
    "is_renting", "is_returning", "last_reported", "eightd_has_available_keys",
]


def station_versions_source(info_docs: DataFrame) -> DataFrame:
    """Typed station elements with a short name, in (snapshot, pos) order columns."""
    el = station_information_elements(info_docs, keep=("snapshot", "ts"))
    short = nullif_empty("e.short_name")
    typed = el.where(short.isNotNull()).select(
        "snapshot",
        "ts",
        "pos",
        short.alias("short_name"),
        hash_key(short).alias("h_station_hashkey"),
        F.col("e.station_id").alias("station_id"),
        F.col("e.name").alias("name"),
        strict_double(nullif_empty("e.lat")).alias("lat"),
        strict_double(nullif_empty("e.lon")).alias("lon"),
        nullif_empty("e.station_type").alias("station_type"),
        strict_boolean(nullif_empty("e.electric_bike_surcharge_waiver")).alias("electric_bike_surcharge_waiver"),
        strict_boolean(nullif_empty("e.has_kiosk")).alias("has_kiosk"),
        F.coalesce(F.col("e.rental_methods"), F.array().cast("array<string>")).alias("rental_methods"),
        nullif_empty("e.region_id").alias("region_id"),
    )
    return typed.withColumn("hash_diff", hash_diff(typed.schema, SAT_STATION_ATTRIBUTES))


def sat_station_history_per_key(info_docs: DataFrame, keep_order: bool = False) -> DataFrame:
    """Station versions with per-key change detection, load_dts the snapshot time."""
    src = station_versions_source(info_docs)
    kept = changed_rows(src, "h_station_hashkey", ["snapshot", "pos"], ["hash_diff"])
    out = kept.withColumn("load_dts", F.col("ts")).withColumn("record_source", F.lit("stg_station_information"))
    cols = SAT_STATION_HISTORY_COLUMNS + (["snapshot", "pos"] if keep_order else [])
    return out.select(*cols)


def region_versions_source(region_docs: DataFrame) -> DataFrame:
    """Region elements with an id, in (snapshot, pos) order columns."""
    return region_elements(region_docs, keep=("snapshot", "ts")).where(F.col("e.region_id").isNotNull()).select(
        "snapshot",
        "pos",
        "ts",
        F.col("e.region_id").alias("region_id"),
        hash_key("e.region_id").alias("h_region_hashkey"),
        F.col("e.name").alias("region_name"),
        F.md5(F.coalesce(F.col("e.name"), F.lit(""))).alias("hash_diff"),
    )


def sat_region_history_per_key(region_docs: DataFrame) -> DataFrame:
    """Region name versions with per-key change detection."""
    kept = changed_rows(region_versions_source(region_docs), "h_region_hashkey", ["snapshot", "pos"], ["hash_diff"])
    return kept.select(
        "h_region_hashkey", "region_name", F.col("ts").alias("load_dts"),
        F.lit("stg_system_regions").alias("record_source"), "hash_diff",
    )


def new_versions(elements: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Elements that change their key's attributes and come after its newest stored version.

    Loading snapshots in poll order, in any batches, stores the same versions as one
    load. An element older than the newest stored version of its key adds nothing.
    """
    order = F.struct("snapshot", "pos")
    if stored is None:
        stored = elements.limit(0)
    newest = stored.groupBy(key).agg(F.max(order).alias("upto"), F.max_by("hash_diff", order).alias("stored_hash"))
    later = elements.join(newest, key, "left").where(F.col("upto").isNull() | (order > F.col("upto")))
    previous = F.lag("hash_diff").over(Window.partitionBy(key).orderBy("snapshot", "pos"))
    changed = later.withColumn("previous", F.coalesce(previous, "stored_hash"))
    return changed.where("previous IS NULL OR previous != hash_diff").drop("upto", "stored_hash", "previous")


def dim_station_current(info_docs: DataFrame, region_docs: DataFrame) -> DataFrame:
    """One row per station key from the newest snapshot that lists it.

    ``station_id`` is the smallest raw short name of the key; the region is
    kept only when some region document lists it.
    """
    src = station_versions_source(info_docs)
    latest = src.groupBy("h_station_hashkey").agg(
        F.min("short_name").alias("station_id"),
        F.max(
            F.struct(
                F.col("snapshot"), (-F.col("pos")).alias("neg_pos"), F.col("name"), F.col("lat"), F.col("lon"),
                F.col("station_type"), F.col("has_kiosk"), F.col("region_id"),
            )
        ).alias("cur"),
    )
    known_regions = (
        region_elements(region_docs, keep=())
        .select(F.col("e.region_id").alias("__rid"))
        .where(F.col("__rid").isNotNull())
        .distinct()
    )
    joined = latest.join(known_regions, F.col("cur.region_id") == F.col("__rid"), "left")
    return joined.select(
        "h_station_hashkey",
        "station_id",
        F.col("cur.name").alias("station_name"),
        F.col("cur.lat").alias("lat"),
        F.col("cur.lon").alias("lon"),
        F.col("cur.station_type").alias("station_type"),
        F.col("cur.has_kiosk").alias("has_kiosk"),
        F.col("__rid").alias("region_id"),
    )


def dim_station_history(history: DataFrame) -> DataFrame:
    """Versions with [valid_from, valid_to) intervals; ``history`` keeps order columns."""
    w = Window.partitionBy("h_station_hashkey").orderBy("snapshot", "pos")
    valid_from = snapshot_name_to_instant(F.col("snapshot"))
    with_from = history.withColumn("valid_from", valid_from)
    nxt = F.lead("valid_from").over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    return with_from.select(
        "h_station_hashkey",
        F.col("name").alias("station_name"),
        "lat",
        "lon",
        "station_type",
        "has_kiosk",
        "valid_from",
        nxt.alias("valid_to"),
        is_last.alias("is_current"),
    )


def _trip_keys(stg: DataFrame) -> DataFrame:
    return stg.select(
        hash_key("trip_id").alias("h_trip_hashkey"),
        "rideable_type",
        "started_at",
        "ended_at",
        minutes_between("started_at", "ended_at").alias("duration_minutes"),
        hash_key("start_station_id").alias("h_start_station_hashkey"),
        hash_key("end_station_id").alias("h_end_station_hashkey"),
        "member_casual",
    )


def fct_trips_current(stg: DataFrame, current: DataFrame) -> DataFrame:
    """One fact row per staged trip with both stations from the current dimension."""
    dim = current.select("h_station_hashkey", "station_id", "station_name", "lat", "lon")

    def role(r):
        return dim.select(
            F.col("h_station_hashkey").alias(f"__{r}"),
            F.col("station_id").alias(f"{r}_station_id"),
            F.col("station_name").alias(f"{r}_station_name_clean"),
            F.col("lat").alias(f"{r}_station_lat"),
            F.col("lon").alias(f"{r}_station_lng"),
        )

    trips = _trip_keys(stg)
    out = trips.join(role("start"), F.col("h_start_station_hashkey") == F.col("__start"), "left").join(
        role("end"), F.col("h_end_station_hashkey") == F.col("__end"), "left"
    )
    return out.select(
        "h_trip_hashkey", "rideable_type", "started_at", "ended_at", "duration_minutes", "h_start_station_hashkey",
        "start_station_id", "start_station_name_clean", "start_station_lat", "start_station_lng",
        "h_end_station_hashkey", "end_station_id", "end_station_name_clean", "end_station_lat", "end_station_lng",
        "member_casual",
    )


def fct_trips_rider_flags(fact: DataFrame) -> DataFrame:
    """Member and casual flags; NULL rider type gives NULL flags."""
    mc = F.col("member_casual")
    return fact.select(
        "h_trip_hashkey", "member_casual", (mc == "member").alias("is_member"), (mc == "casual").alias("is_casual")
    )


def fct_trips_point_in_time(stg: DataFrame, versions: DataFrame) -> DataFrame:
    """Each staged trip with the station version in force at its start and end.

    A range lookup: equality on the station key plus ``valid_from <= t <
    valid_to``. The planner broadcasts the version table while it is small.
    """
    v = versions.select("h_station_hashkey", "valid_from", "valid_to", "station_name", "lat", "lon")
    trips = _trip_keys(stg).select(
        "h_trip_hashkey", "started_at", "ended_at", "h_start_station_hashkey", "h_end_station_hashkey"
    )

    def role(r):
        return v.select(
            F.col("h_station_hashkey").alias(f"__{r}_key"),
            F.col("valid_from").alias(f"__{r}_from"),
            F.col("valid_to").alias(f"__{r}_to"),
            F.col("station_name").alias(f"{r}_station_name"),
            F.col("lat").alias(f"{r}_station_lat"),
            F.col("lon").alias(f"{r}_station_lng"),
        )

    def cond(r, t):
        at = F.col(t).cast("timestamp")
        return (
            (F.col(f"h_{r}_station_hashkey") == F.col(f"__{r}_key"))
            & (F.col(f"__{r}_from") <= at)
            & (F.col(f"__{r}_to").isNull() | (at < F.col(f"__{r}_to")))
        )

    out = trips.join(role("start"), cond("start", "started_at"), "left").join(
        role("end"), cond("end", "ended_at"), "left"
    )
    return out.select(
        "h_trip_hashkey", "started_at", "ended_at", "h_start_station_hashkey", "start_station_name",
        "start_station_lat", "start_station_lng", "h_end_station_hashkey", "end_station_name", "end_station_lat",
        "end_station_lng",
    )


def typed_status(status_docs: DataFrame) -> DataFrame:
    """Status elements with typed values; a value that cannot be cast fails the job."""
    el = station_status_elements(status_docs, keep=("snapshot", "ts", "poll_time"))
    return el.select(
        *[c for c in ("snapshot", "ts", "poll_time", "pos") if c in el.columns],
        F.col("e.station_id").alias("station_id"),
        strict_int(nullif_empty("e.num_bikes_available")).alias("num_bikes_available"),
        strict_int(nullif_empty("e.num_ebikes_available")).alias("num_ebikes_available"),
        strict_int(nullif_empty("e.num_bikes_disabled")).alias("num_bikes_disabled"),
        strict_int(nullif_empty("e.num_docks_available")).alias("num_docks_available"),
        strict_int(nullif_empty("e.num_docks_disabled")).alias("num_docks_disabled"),
        strict_boolean(nullif_empty("e.is_installed")).alias("is_installed"),
        strict_boolean(nullif_empty("e.is_renting")).alias("is_renting"),
        strict_boolean(nullif_empty("e.is_returning")).alias("is_returning"),
        epoch_seconds_to_instant(strict_long(nullif_empty("e.last_reported"))).alias("last_reported"),
        strict_boolean(nullif_empty("e.eightd_has_available_keys")).alias("eightd_has_available_keys"),
    )


def sat_station_status(status_docs: DataFrame, info_docs: DataFrame) -> DataFrame:
    """Availability versions per station key over every status snapshot.

    Status elements pair with station information elements of the same
    station id in the same poll directory that have a short name; a row is
    kept when any status attribute differs from the key's previous row.
    """
    status = typed_status(status_docs).where(F.col("station_id").isNotNull())
    info = station_information_elements(info_docs, keep=("snapshot",))
    short = nullif_empty("e.short_name")
    stations = info.where(short.isNotNull() & F.col("e.station_id").isNotNull()).select(
        F.col("snapshot").alias("__snap"), F.col("e.station_id").alias("__sid"), hash_key(short).alias("h_station_hashkey")
    )
    paired = status.join(
        stations, (F.col("snapshot") == F.col("__snap")) & (F.col("station_id") == F.col("__sid")), "inner"
    )
    kept = changed_rows(paired, "h_station_hashkey", ["snapshot", "pos"], STATUS_ATTRIBUTES)
    return kept.select("h_station_hashkey", "snapshot", *STATUS_ATTRIBUTES, F.col("ts").alias("load_dts"))
