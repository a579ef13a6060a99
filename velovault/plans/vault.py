"""The nine vault models, bound to the staging models.

Hubs: station (short name), region (region id), trip (trip id).
Links: station-region, trip-start station, trip-end station.
Satellites: region name, station attributes, trip attributes.

Every model takes its staging input, the run's ``load_dts`` and the existing
table (``None`` for a first load) and returns the rows to append.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.functions.hashing import hash_diff, hash_key
from velovault.operators import vault as V
from velovault.plans import staging

# Load time used when a run does not pass one, so rebuilds are reproducible.
DEFAULT_LOAD_DTS = dt.datetime(2024, 2, 1, 0, 0, 0)

SAT_STATION_ATTRIBUTES = [
    "station_id", "name", "lat", "lon", "station_type", "electric_bike_surcharge_waiver", "has_kiosk",
    "rental_methods",
]
SAT_TRIP_ATTRIBUTES = [
    "rideable_type", "started_at", "ended_at", "start_station_name", "end_station_name", "start_lat",
    "start_lng", "end_lat", "end_lng", "member_casual",
]

VAULT_MODELS = (
    "hub_station", "hub_region", "hub_trip", "link_station_region", "link_trip_start_station",
    "link_trip_end_station", "sat_region_information", "sat_station_information", "sat_trip_informations",
)

# Which staging model feeds each vault model.
VAULT_SOURCES = {
    "hub_station": "stg_station_information",
    "hub_region": "stg_system_regions",
    "hub_trip": "stg_trips",
    "link_station_region": "stg_station_information",
    "link_trip_start_station": "stg_trips",
    "link_trip_end_station": "stg_trips",
    "sat_region_information": "stg_system_regions",
    "sat_station_information": "stg_station_information",
    "sat_trip_informations": "stg_trips",
}


def hub_station(stg_station_information: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None, dedupe=False) -> DataFrame:
    return V.hub(
        stg_station_information, "short_name", "h_station_hashkey", "bk_station_id", "stg_station_information",
        load_dts, target, dedupe=dedupe,
    )


def hub_region(stg_system_regions: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None, dedupe=False) -> DataFrame:
    return V.hub(
        stg_system_regions, "region_id", "h_region_hashkey", "bk_region_id", "stg_system_regions", load_dts, target,
        dedupe=dedupe,
    )


def hub_trip(stg_trips: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None, unique=False, keep=()) -> DataFrame:
    return V.hub(
        stg_trips, "trip_id", "h_trip_hashkey", "bk_trip_id", "stg_trips", load_dts, target, unique=unique, keep=keep
    )


def link_station_region(
    stg_station_information: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None, dedupe=False
) -> DataFrame:
    return V.link(
        stg_station_information, "short_name", "region_id", "h_station_hashkey", "h_region_hashkey",
        "l_station_region_hashkey", "stg_station_information", load_dts, target, dedupe=dedupe,
    )


def link_trip_start_station(stg_trips: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None, keep=()) -> DataFrame:
    return V.link(
        stg_trips, "trip_id", "start_station_id", "h_trip_hashkey", "h_start_station_hashkey",
        "l_trip_start_station_hashkey", "stg_trips", load_dts, target, keep=keep,
    )


def link_trip_end_station(stg_trips: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None, keep=()) -> DataFrame:
    return V.link(
        stg_trips, "trip_id", "end_station_id", "h_trip_hashkey", "h_end_station_hashkey",
        "l_trip_end_station_hashkey", "stg_trips", load_dts, target, keep=keep,
    )


def sat_region_information(stg_system_regions: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None) -> DataFrame:
    return V.satellite(
        stg_system_regions, "region_id", "h_region_hashkey", ["region_name"], "stg_system_regions", load_dts, target
    )


def sat_station_information(stg_station_information: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None) -> DataFrame:
    """Station attribute versions, from staged rows or from ``staging.station_elements``."""
    if staging.OWN_METHODS in stg_station_information.columns:
        return _sat_of_station_elements(stg_station_information, load_dts, target)
    return V.satellite(
        stg_station_information, "short_name", "h_station_hashkey", SAT_STATION_ATTRIBUTES,
        "stg_station_information", load_dts, target,
    )


def _sat_of_station_elements(elements: DataFrame, load_dts, target: DataFrame | None) -> DataFrame:
    """The satellite's new rows from a log of many documents.

    A row's rental methods are those of the whole log. They are hashed once for each
    different station version, and join the rows only after the known ones are gone,
    so no shuffle carries them row by row.
    """
    own = [c for c in SAT_STATION_ATTRIBUTES if c != "rental_methods"]
    rows = elements.withColumn("version", F.md5(F.to_json(F.struct(staging.RAW_SHORT_NAME, *own))))
    versions = staging.with_gathered_methods(rows.select("version", staging.RAW_SHORT_NAME, *own).distinct(), elements)
    hashes = versions.select("version", hash_diff(versions.schema, SAT_STATION_ATTRIBUTES).alias("hash_diff"))
    new = V.new_keys(rows.join(hashes, "version"), target, "hash_diff")
    return staging.with_gathered_methods(new, elements).select(
        hash_key("short_name").alias("h_station_hashkey"),
        *SAT_STATION_ATTRIBUTES,
        F.lit(load_dts).cast("timestamp").alias("load_dts"),
        F.lit("stg_station_information").alias("record_source"),
        "hash_diff",
    )


def sat_trip_informations(stg_trips: DataFrame, load_dts=DEFAULT_LOAD_DTS, target=None, keep=()) -> DataFrame:
    return V.immutable_satellite(
        stg_trips, "trip_id", "h_trip_hashkey", SAT_TRIP_ATTRIBUTES, "stg_trips", load_dts, target, keep=keep
    )


def build_vault_model(name: str, staging: dict, load_dts=DEFAULT_LOAD_DTS, target=None) -> DataFrame:
    """Rows to add to vault model ``name`` from the staging models in ``staging``."""
    fn = globals()[name]
    return fn(staging[VAULT_SOURCES[name]], load_dts=load_dts, target=target)

