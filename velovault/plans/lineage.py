"""Referential checks across vault tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.sinks.tables import Warehouse

# (link table, parent hub, hash column in the link, hash column in the hub)
LINK_PARENTS = (
    ("link_station_region", "hub_station", "h_station_hashkey", "h_station_hashkey"),
    ("link_station_region", "hub_region", "h_region_hashkey", "h_region_hashkey"),
    ("link_trip_start_station", "hub_trip", "h_trip_hashkey", "h_trip_hashkey"),
    ("link_trip_start_station", "hub_station", "h_start_station_hashkey", "h_station_hashkey"),
    ("link_trip_end_station", "hub_trip", "h_trip_hashkey", "h_trip_hashkey"),
    ("link_trip_end_station", "hub_station", "h_end_station_hashkey", "h_station_hashkey"),
)


def orphan_links(store: Warehouse) -> DataFrame:
    """Per (link, parent hub): link rows whose hash key the hub lacks."""
    frames = []
    for link_name, hub_name, link_col, hub_col in LINK_PARENTS:
        links = store.read(link_name)
        hub = store.read(hub_name).select(F.col(hub_col).alias("__k")).distinct()
        orphans = links.join(hub, F.col(link_col) == F.col("__k"), "left_anti")
        frames.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")).select(
                F.lit(link_name).alias("link_model"), F.lit(hub_name).alias("parent_hub"), "orphan_rows"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
