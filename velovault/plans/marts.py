"""Star schema published from the vault.

- ``dim_region``   every hub region with every name version of its satellite
- ``dim_station``  hub, satellite, region link and region hub; satellite
                   versions and link rows multiply rows
- ``fct_trips``    each trip with duration and both stations' attributes taken
                   from the station dimension (role-playing joins)

Join plan of the fact: the trip satellite and both trip links share the key
``h_trip_hashkey`` and are joined first, so one hash partitioning on that
uniform key serves both joins. The station dimension is small and joined by
broadcast, which also avoids the skew of a very busy station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velovault.functions.parsing import minutes_between

FCT_TRIPS_COLUMNS = [
    "h_trip_hashkey", "rideable_type", "started_at", "ended_at", "duration_minutes", "h_start_station_hashkey",
    "start_station_id", "start_station_name_clean", "start_station_lat", "start_station_lng",
    "h_end_station_hashkey", "end_station_id", "end_station_name_clean", "end_station_lat", "end_station_lng",
    "member_casual",
]
DIM_STATION_COLUMNS = [
    "h_station_hashkey", "station_id", "station_name", "lat", "lon", "station_type", "has_kiosk", "region_id",
]


def dim_region(hub_region: DataFrame, sat_region_information: DataFrame) -> DataFrame:
    sat = sat_region_information.select("h_region_hashkey", "region_name")
    return hub_region.join(sat, "h_region_hashkey", "left").select(
        F.col("bk_region_id").alias("region_id"), "region_name"
    )


def newest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key (one row each)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dim_station(
    hub_station: DataFrame,
    sat_station_information: DataFrame,
    link_station_region: DataFrame,
    hub_region: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Station dimension; every satellite version and link row multiplies rows.

    With ``current_only`` only the newest satellite row and link row per
    station are used (by ``load_dts``, then hash), so each station has one row.
    """
    if current_only:
        sat_station_information = newest_per_key(sat_station_information, "h_station_hashkey", ["load_dts", "hash_diff"])
        link_station_region = newest_per_key(link_station_region, "h_station_hashkey", ["load_dts", "l_station_region_hashkey"])
    sat = sat_station_information.select(
        "h_station_hashkey", F.col("name").alias("station_name"), "lat", "lon", "station_type", "has_kiosk"
    )
    links = link_station_region.select("h_station_hashkey", "h_region_hashkey")
    regions = hub_region.select("h_region_hashkey", F.col("bk_region_id").alias("region_id"))
    out = (
        hub_station.select("h_station_hashkey", F.col("bk_station_id").alias("station_id"))
        .join(sat, "h_station_hashkey", "left")
        .join(links, "h_station_hashkey", "left")
        .join(regions, "h_region_hashkey", "left")
    )
    return out.select(*DIM_STATION_COLUMNS)


def _station_role(dim: DataFrame, role: str) -> DataFrame:
    return dim.select(
        F.col("h_station_hashkey").alias(f"__{role}_key"),
        F.col("station_id").alias(f"{role}_station_id"),
        F.col("station_name").alias(f"{role}_station_name_clean"),
        F.col("lat").alias(f"{role}_station_lat"),
        F.col("lon").alias(f"{role}_station_lng"),
    )


def fct_trips(
    sat_trip_informations: DataFrame,
    link_trip_start_station: DataFrame,
    link_trip_end_station: DataFrame,
    dim_station: DataFrame,
) -> DataFrame:
    """Trip fact; a trip without a link keeps NULL station columns."""
    trips = sat_trip_informations.select(
        "h_trip_hashkey", "rideable_type", "started_at", "ended_at", "member_casual"
    )
    starts = link_trip_start_station.select("h_trip_hashkey", "h_start_station_hashkey")
    ends = link_trip_end_station.select("h_trip_hashkey", "h_end_station_hashkey")
    start_dim, end_dim = _station_role(dim_station, "start"), _station_role(dim_station, "end")
    out = (
        trips.join(starts, "h_trip_hashkey", "left")
        .join(ends, "h_trip_hashkey", "left")
        .join(start_dim, F.col("h_start_station_hashkey") == F.col("__start_key"), "left")
        .join(end_dim, F.col("h_end_station_hashkey") == F.col("__end_key"), "left")
    )
    return out.select(
        *[
            minutes_between("started_at", "ended_at").alias("duration_minutes") if c == "duration_minutes" else F.col(c)
            for c in FCT_TRIPS_COLUMNS
        ]
    )


def trips_by_station_rider(fact: DataFrame) -> DataFrame:
    """Trips and mean duration per start station and rider type, NULLs grouped."""
    return fact.groupBy("start_station_id", "member_casual").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("duration_minutes").alias("avg_duration_minutes")
    )
