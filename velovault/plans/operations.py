"""Reports for running the system: odd trips, bikes on the road, missing bikes, service periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velovault.functions.geo import haversine_km
from velovault.functions.parsing import lenient_int, nullif_empty
from velovault.operators.documents import station_information_elements, station_status_elements
from velovault.plans.reports import station_key

MINUTE = 60e6  # microseconds


def trip_duration_outliers(raw: DataFrame, reach: int = 3) -> DataFrame:
    """Trips outside their route's usual range of durations.

    The range reaches ``reach`` times the distance between the quartiles beyond
    them. Quartiles come from counts of equal durations, so a busy route costs no
    more than it has different durations.
    """
    trips = raw.where("started_at IS NOT NULL AND ended_at IS NOT NULL").where(
        "start_station_id IS NOT NULL AND end_station_id IS NOT NULL"
    ).select(
        "trip_id",
        "source_file",
        station_key("start_station_id").alias("start_station_id"),
        station_key("end_station_id").alias("end_station_id"),
        F.timestamp_diff("MICROSECOND", "started_at", "ended_at").alias("took"),
    )
    route = ["start_station_id", "end_station_id"]
    w = Window.partitionBy(*route)
    counts = trips.groupBy(*route, "took").agg(F.count(F.lit(1)).alias("n")).select(
        *route,
        "took",
        F.sum("n").over(w).alias("trips"),
        F.sum("n").over(w.orderBy("took").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
    )

    def quartile(q):
        return F.min(F.when(F.col("upto") * 4 >= F.col("trips") * q, F.col("took")))

    spread = (F.col("q3") - F.col("q1")) * reach
    ranges = counts.groupBy(*route).agg(quartile(1).alias("q1"), quartile(3).alias("q3")).select(
        *route, (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high")
    )
    return trips.join(ranges, route).where("took < low OR took > high").select(
        "trip_id",
        "source_file",
        *route,
        (F.col("took") / MINUTE).alias("minutes"),
        (F.col("low") / MINUTE).alias("low_minutes"),
        (F.col("high") / MINUTE).alias("high_minutes"),
    )


def fleet_in_use(raw: DataFrame) -> DataFrame:
    """Most trips under way at one instant of each UTC hour, and the minutes ridden in it.

    Trips are cut at full hours, and starts and ends at the same instant add up
    before they are put in order, so hours are worked on side by side.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.date_trunc("hour", F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = raw.where("ended_at > started_at").select(
        "started_at", "ended_at", F.explode(F.sequence(F.date_trunc("hour", "started_at"), last, hour)).alias("hour")
    ).select("hour", F.greatest("started_at", "hour").alias("a"), F.least("ended_at", F.col("hour") + hour).alias("b"))
    moves = pieces.select(
        "hour",
        F.explode(F.array(
            F.struct(F.col("a").alias("at"), F.lit(1).alias("change"), F.timestamp_diff("MICROSECOND", "a", "b").alias("rode")),
            F.struct(F.col("b").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("rode")),
        )).alias("m"),
    )
    moves = moves.groupBy("hour", "m.at").agg(F.sum("m.change").alias("change"), F.sum("m.rode").alias("rode"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.withColumn("bikes", F.sum("change").over(so_far)).groupBy("hour").agg(
        F.max("bikes").alias("peak_bikes"), (F.sum("rode") / MINUTE).alias("ride_minutes")
    )


def _first_elements(elements: DataFrame, value) -> DataFrame:
    """``value`` of each station's first element in each snapshot."""
    own = elements.where("e.station_id IS NOT NULL").groupBy("snapshot", "poll_time", F.col("e.station_id").alias("station"))
    return own.agg(F.min_by(value, "pos").alias("value"))


def reported_bikes(status_docs: DataFrame, info_docs: DataFrame) -> DataFrame:
    """Bikes of each station at each poll, as its status reports them, by the station id that trips use."""
    keep = ("snapshot", "poll_time")
    bikes = _first_elements(station_status_elements(status_docs, keep), lenient_int("e.num_bikes_available"))
    names = _first_elements(station_information_elements(info_docs, keep), nullif_empty("e.short_name"))
    return (
        bikes.withColumnRenamed("value", "bikes").where("bikes IS NOT NULL")
        .join(names.where("value IS NOT NULL").drop("poll_time"), ["snapshot", "station"])
        .groupBy(station_key("value").alias("station_id"), "poll_time")
        .agg(F.sum("bikes").alias("bikes"))
    )


def station_rebalancing_gaps(flows: DataFrame, status_docs: DataFrame, info_docs: DataFrame) -> DataFrame:
    """Each station's hourly flows with the bikes last reported at or before the hour, and how many were missing."""
    reported = reported_bikes(status_docs, info_docs)
    report = F.struct(F.col("poll_time").alias("reported_at"), "bikes")
    flow = F.struct("departures", "arrivals")
    both = reported.select("station_id", F.col("poll_time").alias("at"), report.alias("report")).unionByName(
        flows.select("station_id", F.col("hour").alias("at"), flow.alias("flow")), allowMissingColumns=True
    )
    # Reports come before the flows of the same instant.
    order = Window.partitionBy("station_id").orderBy("at", F.col("flow").isNotNull())
    known = both.withColumn("report", F.last("report", ignorenulls=True).over(order)).where("flow IS NOT NULL")
    return known.select(
        "station_id",
        F.col("at").alias("hour"),
        "flow.departures",
        "flow.arrivals",
        "report.reported_at",
        "report.bikes",
        (F.col("flow.departures") - F.col("flow.arrivals") - F.col("report.bikes")).alias("gap"),
    )


def station_service_periods(info_docs: DataFrame) -> DataFrame:
    """Unbroken runs of station information documents that list a station."""
    order = Window.orderBy("snapshot")  # one row per poll, without its document
    polls = info_docs.select("snapshot", "poll_time").distinct().select(
        "snapshot", "poll_time", F.row_number().over(order).alias("nr"), F.lead("poll_time").over(order).alias("next_poll")
    )
    listed = station_information_elements(info_docs, ("snapshot",)).select("snapshot", F.col("e.station_id").alias("station_id"))
    seen = listed.where("station_id IS NOT NULL").distinct().join(polls, "snapshot")
    run = F.col("nr") - F.row_number().over(Window.partitionBy("station_id").orderBy("nr"))
    return seen.withColumn("run", run).groupBy("station_id", "run").agg(
        F.min("poll_time").alias("first_seen"),
        F.max("poll_time").alias("last_seen"),
        F.max_by("next_poll", "nr").alias("gone_by"),
        F.count(F.lit(1)).alias("snapshots"),
    ).drop("run")


def bike_relocations(rides: DataFrame, min_km: float = 0.1) -> DataFrame:
    """Where numbered bikes were moved without a rider, from one ride to the next.

    ``rides`` has one row per ride with the bike's number in ``rideable_type``. A bike was moved
    when a ride starts at least ``min_km`` from where the previous one ended. Without a
    known end time or position (a NULL or zero coordinate) nothing can be said.
    """
    rides = rides.where(F.col("rideable_type").isNotNull() & F.col("started_at").isNotNull())
    order = Window.partitionBy("rideable_type").orderBy("started_at", F.col("ended_at").asc_nulls_last(), "trip_id")
    end = F.struct(F.col("ended_at").alias("at"), F.col("end_station_id").alias("station"), F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng"))
    found = rides.withColumn("left", F.lag(end).over(order)).where(F.col("started_at") > F.col("left.at"))
    for coordinate in ("left.lat", "left.lng", "start_lat", "start_lng"):
        found = found.where(F.col(coordinate) != 0)
    return found.select(
        "trip_id",
        F.col("rideable_type").alias("bike_id"),
        F.col("left.station").alias("from_station_id"),
        F.col("left.at").alias("left_at"),
        F.col("start_station_id").alias("to_station_id"),
        F.col("started_at").alias("found_at"),
        haversine_km("left.lat", "left.lng", "start_lat", "start_lng").alias("distance_km"),
    ).where(F.col("distance_km") >= min_km)
