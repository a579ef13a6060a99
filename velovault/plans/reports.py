"""Trip reports over the raw trip table.

Station ids are compared as ``upper(trim(id))`` (spaces only), never
otherwise repaired. Durations are ``(ended_at - started_at)`` in seconds with
fractions. Aggregations by station are partial (map-side) so the very busy
central station never moves more than one row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velovault.functions.geo import haversine_km
from velovault.functions.hashing import hash_key
from velovault.functions.parsing import nullif_empty, seconds_between, strict_double
from velovault.operators.documents import station_information_elements
from velovault.operators.nearest import nearest
from velovault.operators.ranking import top_k_per_group
from velovault.operators.sketches import approx_quantiles, distinct_estimate


def station_key(c) -> F.Column:
    return F.upper(F.trim(F.col(c)))


def minutes(df: DataFrame) -> F.Column:
    return seconds_between("started_at", "ended_at") / F.lit(60.0)


def daily_trips_by_region(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Trips per UTC day and start region (current station dimension), by rider type."""
    dim = current.select(F.col("h_station_hashkey").alias("__h"), "region_id")
    trips = raw.where(F.col("started_at").isNotNull()).select(
        F.to_date("started_at").alias("trip_date"),
        hash_key("start_station_id").alias("__k"),
        "member_casual",
        seconds_between("started_at", "ended_at").alias("__s"),
    )
    joined = trips.join(dim, F.col("__k") == F.col("__h"), "left")
    return joined.groupBy("trip_date", "region_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("member_casual") == "member", 1)).alias("member_trips"),
        F.count(F.when(F.col("member_casual") == "casual", 1)).alias("casual_trips"),
        F.coalesce(F.sum(F.col("__s") / 60.0), F.lit(0.0)).alias("total_minutes"),
    )


def _trip_ends(raw: DataFrame, start_time: str, end_time: str) -> DataFrame:
    """One row per trip end (start and end) in a single pass over ``raw``.

    Both ends come from one scan of the trip plan: a union of two branches
    would prune different columns in each and compute the trip plan twice.
    """
    ends = F.array(
        F.struct(station_key("start_station_id").alias("station_id"), F.col(start_time).alias("t"),
                 F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(station_key("end_station_id").alias("station_id"), F.col(end_time).alias("t"),
                 F.lit(0).alias("d"), F.lit(1).alias("a")),
    )
    return raw.select(F.inline(ends))


def hourly_station_flows(raw: DataFrame) -> DataFrame:
    """Departures and arrivals per station and UTC hour."""
    ends = _trip_ends(raw, "started_at", "ended_at").where(F.col("station_id").isNotNull() & F.col("t").isNotNull())
    out = ends.groupBy("station_id", F.date_trunc("hour", "t").alias("hour")).agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    return out.withColumn("net", F.col("arrivals") - F.col("departures"))


def _routes(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()).select(
        station_key("start_station_id").alias("start_station_id"),
        station_key("end_station_id").alias("end_station_id"),
        "started_at",
        "ended_at",
    )


def origin_destination_counts(raw: DataFrame) -> DataFrame:
    return _routes(raw).groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(seconds_between("started_at", "ended_at") / 60.0).alias("avg_minutes")
    )


def top_routes_per_day(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest routes of each UTC day (ties by start, then end id)."""
    counts = (
        _routes(raw)
        .where(F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("trip_date"), "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = top_k_per_group(
        counts,
        ["trip_date"],
        [F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()],
        k,
        tie_cols=["start_station_id", "end_station_id"],
    )
    return ranked.select("trip_date", "rank", "start_station_id", "end_station_id", "trips")


def _station_minutes(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    ).select(station_key("start_station_id").alias("station_id"), minutes(raw).alias("minutes"))


def duration_percentiles_by_station(raw: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of trip minutes per start station.

    Equal durations are counted first, so a busy station costs no more than it
    has different durations.
    """
    counts = _station_minutes(raw).groupBy("station_id", "minutes").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("station_id")
    ranked = counts.select(
        "station_id",
        "minutes",
        F.sum("c").over(w).alias("trips"),
        F.sum("c").over(w.orderBy("minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
    )

    def at(tenths):
        return F.min(F.when(F.col("upto") * 10 >= F.col("trips") * tenths, F.col("minutes")))

    return ranked.groupBy("station_id", "trips").agg(at(5).alias("p50_minutes"), at(9).alias("p90_minutes"))


def approx_duration_quantiles(raw: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Median and 90th percentile per start station within ``rank_error * n`` ranks."""
    q = approx_quantiles(F.col("minutes"), [0.5, 0.9], rank_error)
    out = _station_minutes(raw).groupBy("station_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("__q"))
    return out.select("station_id", "trips", F.col("__q")[0].alias("p50_minutes"), F.col("__q")[1].alias("p90_minutes"))


def approx_distinct_routes_per_day(raw: DataFrame) -> DataFrame:
    """Distinct routes per UTC day from an HLL sketch, with exact trip counts."""
    routes = _routes(raw).where(F.col("started_at").isNotNull())
    route = F.concat_ws("\u0001", "start_station_id", "end_station_id")
    return routes.groupBy(F.to_date("started_at").alias("trip_date")).agg(
        distinct_estimate(route).cast("bigint").alias("routes_estimate"), F.count(F.lit(1)).alias("trips")
    )


def busiest_stations(raw: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` start stations by trips. Counts are exact: partial ones are as few as there are stations."""
    ids = raw.where(F.col("start_station_id").isNotNull()).select(station_key("start_station_id").alias("station_id"))
    counts = ids.groupBy("station_id").agg(F.count(F.lit(1)).alias("trips_estimate"))
    order = [F.col("trips_estimate").desc(), F.col("station_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "station_id", "trips_estimate")


def rider_mix_by_hour(raw: DataFrame) -> DataFrame:
    counts = raw.where(F.col("started_at").isNotNull()).groupBy(
        F.hour("started_at").alias("hour_of_day"), "member_casual"
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("hour_of_day")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def trip_distance_stats(raw: DataFrame) -> DataFrame:
    """Straight-line distance and speed per bike type."""
    coords = ["start_lat", "start_lng", "end_lat", "end_lng"]
    ok = F.lit(True)
    for c in coords:
        ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
    ok = ok & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull() & (F.col("ended_at") > F.col("started_at"))
    rows = raw.where(ok).select(
        "rideable_type",
        haversine_km("start_lat", "start_lng", "end_lat", "end_lng").alias("km"),
        (seconds_between("started_at", "ended_at") / 3600.0).alias("hours"),
    )
    return rows.groupBy("rideable_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("km").alias("avg_km"),
        F.avg(F.col("km") / F.col("hours")).alias("avg_kmh"),
        F.count(F.when(F.col("km") == 0, 1)).alias("round_trips"),
    )


def orphan_trip_stations(raw: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Trip station ids whose hash key no station information element published."""
    ends = _trip_ends(raw, "started_at", "ended_at").where(F.col("station_id").isNotNull())
    counted = ends.groupBy("station_id").agg(
        F.sum("d").cast("bigint").alias("start_trips"), F.sum("a").cast("bigint").alias("end_trips")
    )
    keys = known_keys.select(F.col("h_station_hashkey").alias("__h")).distinct()
    return counted.join(keys, F.md5(F.col("station_id")) == F.col("__h"), "left_anti")


def match_orphan_stations(orphans: DataFrame, raw: DataFrame, info_docs: DataFrame) -> DataFrame:
    """The published station nearest to where trips with each unknown station id start and end."""

    def end(side):
        return F.struct(station_key(f"{side}_station_id").alias("station_id"),
                        F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng"))

    ends = raw.select(F.inline(F.array(end("start"), end("end")))).where("lat != 0 AND lng != 0")
    places = ends.groupBy("station_id").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    places = orphans.select("station_id").join(places, "station_id")
    value = F.struct(F.col("e.name").alias("name"), strict_double(nullif_empty("e.lat")).alias("lat"),
                     strict_double(nullif_empty("e.lon")).alias("lon"))
    published = station_information_elements(info_docs, ("snapshot",)).where("e.station_id IS NOT NULL").groupBy(
        F.col("e.station_id").alias("feed_station_id")
    ).agg(F.max_by(value, F.struct("snapshot", -F.col("pos"))).alias("v")).select("feed_station_id", "v.*")
    found = nearest(places, published, "station_id", "lat", "lng", "feed_station_id", "lat", "lon")
    found = found.join(published.select("feed_station_id", "name"), "feed_station_id")
    return orphans.select("station_id", (F.col("start_trips") + F.col("end_trips")).alias("trip_ends")).join(
        found, "station_id", "left"
    ).select("station_id", "trip_ends", "feed_station_id", "name", "distance_km")
