"""Staging models: typed rows from the raw trip table and the raw feed logs.

- ``stg_trips``                raw trips, zone dropped, before a cutoff date
- ``stg_station_information``  one typed row per listed station
- ``stg_station_status``       status rows of stations known to station
                               information, with their short name
- ``stg_system_regions``       one row per listed region

Feed values are cast strictly: a present value that cannot be cast fails the
job. Staging is lazy (a view); callers persist it when several writes read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.functions.parsing import (
    epoch_seconds_to_instant,
    nullif_empty,
    strict_boolean,
    strict_double,
    strict_int,
    strict_long,
)
from velovault.operators.documents import region_elements, station_information_elements, station_status_elements

DEFAULT_TRIP_CUTOFF = dt.date(2024, 1, 3)

STG_TRIPS_COLUMNS = [
    "trip_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
    "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
]

STG_STATION_INFORMATION_COLUMNS = [
    "station_id", "name", "short_name", "lat", "lon", "region_id", "capacity", "station_type", "has_kiosk",
    "eightd_has_key_dispenser", "electric_bike_surcharge_waiver", "rental_methods", "rental_uri_android",
    "rental_uri_ios",
]

STG_STATION_STATUS_COLUMNS = [
    "short_name", "station_id", "num_bikes_available", "num_bikes_disabled", "num_docks_available",
    "num_docks_disabled", "is_installed", "is_renting", "is_returning", "last_reported",
    "eightd_has_available_keys",
]


def stg_trips(raw_trips: DataFrame, cutoff: dt.date | None = DEFAULT_TRIP_CUTOFF) -> DataFrame:
    """Stage raw trips: keep starts before ``cutoff`` (UTC date), drop the zone.

    The cutoff is written as a comparison on the raw instant so it reaches
    the Parquet scan as a pushed filter, and on the start-date partition
    column when the input is the stored raw table. ``cutoff=None`` keeps
    every trip.
    """
    df = raw_trips
    if cutoff is not None:
        bound = dt.datetime(cutoff.year, cutoff.month, cutoff.day)
        df = df.where(F.col("started_at") < F.lit(bound.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
        if "start_date" in raw_trips.columns:
            # The stored raw table is partitioned by start date: prune partitions too.
            df = df.where(F.col("start_date") < F.lit(cutoff))
    return df.select(
        *[
            F.col(c).cast("timestamp_ntz").alias(c) if c in ("started_at", "ended_at") else F.col(c)
            for c in STG_TRIPS_COLUMNS
        ]
    )


#: Columns of station elements that stand for the gathered rental methods until these are joined.
RAW_SHORT_NAME = "raw_short_name"
OWN_METHODS = "own_methods"


def station_elements(info_docs: DataFrame) -> DataFrame:
    """Typed elements with a short name, each with only its own rental methods.

    Rows stay small however many documents the log has, so they can be kept and
    shuffled; ``with_gathered_methods`` completes them.
    """
    keep = [c for c in ("snapshot", "ts") if c in info_docs.columns]
    el = station_information_elements(info_docs, keep=keep).where(F.col("e.short_name").isNotNull())
    e = F.col
    return el.select(
        e("e.station_id").alias("station_id"),
        e("e.name").alias("name"),
        nullif_empty("e.short_name").alias("short_name"),
        strict_double("e.lat").alias("lat"),
        strict_double("e.lon").alias("lon"),
        nullif_empty("e.region_id").alias("region_id"),
        strict_int(nullif_empty("e.capacity")).alias("capacity"),
        nullif_empty("e.station_type").alias("station_type"),
        strict_boolean("e.has_kiosk").alias("has_kiosk"),
        strict_boolean("e.eightd_has_key_dispenser").alias("eightd_has_key_dispenser"),
        strict_boolean("e.electric_bike_surcharge_waiver").alias("electric_bike_surcharge_waiver"),
        e("e.rental_methods").alias(OWN_METHODS),
        e("e.rental_uris.android").alias("rental_uri_android"),
        e("e.rental_uris.ios").alias("rental_uri_ios"),
        e("e.short_name").alias(RAW_SHORT_NAME),
        *[e(c) for c in keep],
        e("pos"),
    )


def with_gathered_methods(rows: DataFrame, elements: DataFrame) -> DataFrame:
    """``rows`` with ``rental_methods``: those of all ``elements`` with the same raw short name.

    The methods are in log order, repeats kept; ``[]`` when there are none. Every row gets
    the methods of the whole log, so this join belongs after all other shuffles.
    """
    order = F.col("snapshot") if "snapshot" in elements.columns else F.lit("")
    methods = elements.select(
        F.col(RAW_SHORT_NAME), order.alias("__snap"), "pos", F.posexplode(OWN_METHODS).alias("__mpos", "__m")
    )
    gathered = methods.groupBy(RAW_SHORT_NAME).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("__snap", "pos", "__mpos", "__m"))), lambda x: x["__m"]
        ).alias("__methods")
    )
    none = F.array().cast("array<string>")
    joined = rows.join(gathered, RAW_SHORT_NAME, "left")
    return joined.withColumn("rental_methods", F.coalesce("__methods", none)).drop("__methods")


def stg_station_information(info_docs: DataFrame, keep_order: bool = False) -> DataFrame:
    """Flatten station information documents: one row per element with a short name.

    ``rental_methods`` gathers the methods of every element in the log with
    the same raw short name (so a station listed in several documents gets
    them all); ``[]`` when none. ``keep_order`` carries snapshot, ts and pos.
    """
    elements = station_elements(info_docs)
    order = [c for c in ("snapshot", "ts", "pos") if c in elements.columns] if keep_order else []
    return with_gathered_methods(elements, elements).select(*STG_STATION_INFORMATION_COLUMNS, *order)


def typed_status(elements: DataFrame) -> DataFrame:
    """Cast status element leaves: counts to int, flags to boolean, epoch to instant."""
    e = F.col
    return elements.select(
        *[c for c in elements.columns if c != "e"],
        e("e.station_id").alias("station_id"),
        strict_int(nullif_empty("e.num_bikes_available")).alias("num_bikes_available"),
        strict_int(nullif_empty("e.num_bikes_disabled")).alias("num_bikes_disabled"),
        strict_int(nullif_empty("e.num_docks_available")).alias("num_docks_available"),
        strict_int(nullif_empty("e.num_docks_disabled")).alias("num_docks_disabled"),
        strict_boolean("e.is_installed").alias("is_installed"),
        strict_boolean("e.is_renting").alias("is_renting"),
        strict_boolean("e.is_returning").alias("is_returning"),
        epoch_seconds_to_instant(strict_long(nullif_empty("e.last_reported"))).alias("last_reported"),
        strict_boolean("e.eightd_has_available_keys").alias("eightd_has_available_keys"),
    )


def stg_station_status(status_docs: DataFrame, station_information: DataFrame) -> DataFrame:
    """Status rows paired with every station information row of equal station id.

    Pairs whose short name is NULL, and statuses of unknown stations, drop
    out. Station information is bounded by the station list, so the planner
    may broadcast it.
    """
    el = station_status_elements(status_docs, keep=()).where(F.col("e.station_id").isNotNull())
    status = typed_status(el)
    stations = station_information.where(F.col("short_name").isNotNull()).select(
        F.col("station_id").alias("__sid"), "short_name"
    )
    joined = status.join(stations, F.col("station_id") == F.col("__sid"), "inner")
    return joined.select(*STG_STATION_STATUS_COLUMNS)


def stg_system_regions(region_docs: DataFrame) -> DataFrame:
    """One row per listed region; no filter, '' stays ''."""
    el = region_elements(region_docs, keep=())
    return el.select(F.col("e.region_id").alias("region_id"), F.col("e.name").alias("region_name"))


def feed_docs(log: DataFrame, feed: str) -> DataFrame:
    """Documents of one feed from a raw snapshot log."""
    return log.where(F.col("feed") == feed)
