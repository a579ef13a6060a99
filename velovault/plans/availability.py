"""Station availability from status snapshots.

- ``station_availability_timeline``  bikes, docks and fill ratio per element
- ``station_empty_full_time``        seconds empty / full per station and day
- ``station_outage_episodes``        runs of consecutive not-renting polls
- ``station_capacity_utilisation``   average bikes against published capacity
- ``station_region_changes``         region moves in station information
- ``station_rental_methods``         one row per rental method per snapshot
- ``station_detours``                nearest station that helps where one is empty or full

Status values are typed leniently here (a report should not die on one bad
value; ``validate_snapshot_files`` lists such files). Windows are per
station, ordered by poll time, so a task holds one station's polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velovault.functions.parsing import lenient_boolean, lenient_double, lenient_int, nullif_empty, snapshot_name_to_instant
from velovault.operators.documents import station_information_elements, station_status_elements
from velovault.operators.nearest import nearest


def station_availability_timeline(status_docs: DataFrame) -> DataFrame:
    el = station_status_elements(status_docs, keep=("snapshot",)).where(F.col("e.station_id").isNotNull())
    bikes = lenient_int("e.num_bikes_available")
    docks = lenient_int("e.num_docks_available")
    total = bikes + docks
    return el.select(
        "snapshot",
        snapshot_name_to_instant(F.col("snapshot")).alias("poll_time"),
        F.col("e.station_id").alias("station_id"),
        bikes.alias("bikes"),
        lenient_int("e.num_ebikes_available").alias("ebikes"),
        docks.alias("docks"),
        lenient_boolean("e.is_renting").alias("is_renting"),
        lenient_boolean("e.is_returning").alias("is_returning"),
        F.when(total > 0, bikes.cast("double") / total).alias("fill_ratio"),
        "pos",
    )


def first_per_station_snapshot(timeline: DataFrame) -> DataFrame:
    """The first element of each station in each snapshot (document order).

    Elements hardly repeat. They are dealt out before they are grouped, as grouping them where
    their documents are read would sort all elements of a whole file in one task.
    """
    cols = [c for c in timeline.columns if c not in ("station_id", "snapshot", "pos")]
    picked = timeline.repartition("station_id", "snapshot").groupBy("station_id", "snapshot").agg(F.min(F.struct("pos", *cols)).alias("__f"))
    return picked.select("station_id", "snapshot", *[F.col(f"__f.{c}").alias(c) for c in cols])


def station_empty_full_time(timeline: DataFrame) -> DataFrame:
    """Held seconds per station and UTC day, split at midnights."""
    obs = first_per_station_snapshot(timeline)
    w = Window.partitionBy("station_id").orderBy("poll_time")
    held = obs.withColumn("__until", F.lead("poll_time").over(w)).where(F.col("__until").isNotNull())
    days = F.sequence(
        F.to_date("poll_time"),
        F.to_date(F.col("__until") - F.expr("INTERVAL 1 MICROSECOND")),
        F.expr("INTERVAL 1 DAY"),
    )
    pieces = held.select("station_id", "bikes", "docks", "poll_time", "__until", F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp")
    start = F.greatest(F.col("poll_time"), day_start)
    end = F.least(F.col("__until"), day_start + F.expr("INTERVAL 1 DAY"))
    seconds = F.timestamp_diff("SECOND", start, end)
    pieces = pieces.withColumn("__s", seconds)
    return pieces.groupBy("station_id", "day").agg(
        F.sum("__s").cast("bigint").alias("observed_seconds"),
        F.sum(F.when((F.col("bikes") == 0) & F.col("docks").isNotNull(), F.col("__s")).otherwise(0)).cast("bigint").alias("empty_seconds"),
        F.sum(F.when((F.col("docks") == 0) & F.col("bikes").isNotNull(), F.col("__s")).otherwise(0)).cast("bigint").alias("full_seconds"),
    )


def station_outage_episodes(timeline: DataFrame) -> DataFrame:
    """Maximal runs of consecutive polls with ``is_renting`` false, per station."""
    obs = first_per_station_snapshot(timeline)
    w = Window.partitionBy("station_id").orderBy("poll_time")
    numbered = obs.select(
        "station_id",
        "poll_time",
        "is_renting",
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(Window.partitionBy("station_id")).alias("__n"),
    )
    down = numbered.where(F.col("is_renting") == F.lit(False))
    wd = Window.partitionBy("station_id").orderBy("poll_time")
    grouped = down.withColumn("__grp", F.col("__rn") - F.row_number().over(wd))
    return grouped.groupBy("station_id", "__grp").agg(
        F.min("poll_time").alias("first_poll"),
        F.max("poll_time").alias("last_poll"),
        F.count(F.lit(1)).alias("snapshots"),
        (F.max("__rn") == F.max("__n")).alias("ongoing"),
    ).drop("__grp")


def station_capacity_utilisation(timeline: DataFrame, info_docs: DataFrame) -> DataFrame:
    """Per station and day: mean bikes, greatest capacity, mean bikes/capacity."""
    obs = first_per_station_snapshot(timeline).where(F.col("bikes").isNotNull())
    info = station_information_elements(info_docs, keep=("snapshot",)).where(F.col("e.station_id").isNotNull())
    capacity = info.groupBy(F.col("snapshot").alias("__snap"), F.col("e.station_id").alias("__sid")).agg(
        F.min(F.struct("pos", lenient_int("e.capacity").alias("cap"))).alias("__c")
    ).select("__snap", "__sid", F.col("__c.cap").alias("capacity"))
    paired = obs.join(
        capacity, (F.col("snapshot") == F.col("__snap")) & (F.col("station_id") == F.col("__sid")), "inner"
    ).where(F.col("capacity").isNotNull() & (F.col("capacity") != 0))
    return paired.groupBy("station_id", F.to_date("poll_time").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("bikes").alias("avg_bikes"),
        F.max("capacity").alias("capacity"),
        F.avg(F.col("bikes") / F.col("capacity")).alias("avg_utilisation"),
    )


def station_region_changes(info_docs: DataFrame) -> DataFrame:
    """Each time a station id's region differs from its previous snapshot's."""
    el = station_information_elements(info_docs, keep=("snapshot",)).where(F.col("e.station_id").isNotNull())
    first = el.groupBy(F.col("e.station_id").alias("station_id"), "snapshot").agg(
        F.min(F.struct("pos", nullif_empty("e.region_id").alias("region"))).alias("__f")
    ).select("station_id", "snapshot", F.col("__f.region").alias("region"))
    w = Window.partitionBy("station_id").orderBy("snapshot")
    prev = first.select(
        "station_id", "snapshot", "region",
        F.lag("region").over(w).alias("from_region"),
        F.row_number().over(w).alias("__rn"),
    )
    return prev.where((F.col("__rn") > 1) & ~F.col("region").eqNullSafe(F.col("from_region"))).select(
        "station_id", "snapshot", "from_region", F.col("region").alias("to_region")
    )


def station_rental_methods(info_docs: DataFrame) -> DataFrame:
    """One row per rental method of each element's own array."""
    el = station_information_elements(info_docs, keep=("snapshot",)).where(F.col("e.station_id").isNotNull())
    return el.select(
        "snapshot",
        F.col("e.station_id").alias("station_id"),
        nullif_empty("e.short_name").alias("short_name"),
        F.posexplode(F.col("e.rental_methods")).alias("__p", "method"),
    ).select("snapshot", "station_id", "short_name", (F.col("__p") + 1).cast("int").alias("pos"), "method").where(
        F.col("method").isNotNull()
    )


def station_detours(timeline: DataFrame, info_docs: DataFrame) -> DataFrame:
    """For each station without a bike or a dock to offer, the nearest one of the same snapshot that offers it.

    ``need`` is ``bike`` or ``dock``. Stations that no snapshot places, or that report no count, are left
    out.
    """
    el = station_information_elements(info_docs, keep=("snapshot",)).where(F.col("e.station_id").isNotNull())
    elements = el.select(
        "snapshot", F.col("e.station_id").alias("station_id"), "pos", lenient_double("e.lat").alias("lat"), lenient_double("e.lon").alias("lon"))
    placed = first_per_station_snapshot(elements).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    stations = first_per_station_snapshot(timeline).join(placed, ["snapshot", "station_id"])

    def side(need: str, count: str, flag: str) -> Column:
        open_ = F.coalesce(F.col(flag), F.lit(True))
        return F.struct(F.lit(need).alias("need"), F.col(count).isNotNull().alias("known"), ((F.col(count) > 0) & open_).alias("offers"))

    sides = F.array(side("bike", "bikes", "is_renting"), side("dock", "docks", "is_returning"))
    rows = stations.select("snapshot", "station_id", "lat", "lon", F.explode(sides).alias("s")).where("s.known")
    rows = rows.select("snapshot", "station_id", "lat", "lon", "s.need", "s.offers", F.concat_ws(" ", "s.need", "snapshot").alias("place"))
    asking = rows.where(~F.col("offers")).withColumn("point", F.struct("snapshot", "station_id", "need"))
    found = nearest(
        asking, rows.where("offers").withColumnRenamed("station_id", "other_station_id"), "point", "lat", "lon",
        "other_station_id", "lat", "lon", within="place",
    ).select("point.*", "other_station_id", "distance_km")
    keys = ["snapshot", "station_id", "need"]
    return asking.select(*keys).join(found, keys, "left").select(*keys, "other_station_id", "distance_km")
