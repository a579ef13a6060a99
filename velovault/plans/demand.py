"""Riders' demand at stations: what stock-outs cost, the week ahead, and stations of the same rhythm."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velovault.plans.operations import reported_bikes
from velovault.plans.reports import station_key

FORECAST_START = dt.datetime(2024, 1, 25)
WEEK = 168  # hours
HOUR = "INTERVAL 1 HOUR"


def departures(trips: DataFrame) -> DataFrame:
    """Station and time of each trip's start, where both are known."""
    return trips.where("started_at IS NOT NULL AND start_station_id IS NOT NULL").select(
        station_key("start_station_id").alias("station_id"), "started_at"
    )


def station_lost_demand(trips: DataFrame, status_docs: DataFrame, info_docs: DataFrame) -> DataFrame:
    """Departures lost to empty stations, by the rate at which riders leave in the same hour of day.

    A reported number of bikes holds until the station's next report. These spells
    are cut at full hours, so trips meet only the spells of their own station and hour.
    """
    following = F.lead("poll_time").over(Window.partitionBy("station_id").orderBy("poll_time"))
    held = reported_bikes(status_docs, info_docs).withColumn("until", following).where("until > poll_time")
    hours = F.sequence(F.date_trunc("hour", "poll_time"), F.date_trunc("hour", F.expr("until - INTERVAL 1 SECOND")), F.expr(HOUR))
    spells = held.select("*", F.explode(hours).alias("hour")).select(
        "station_id",
        "hour",
        F.greatest("poll_time", "hour").alias("a"),
        F.least("until", F.expr(f"hour + {HOUR}")).alias("b"),
        "bikes",
    )
    hour_of_day = F.hour("hour").alias("hour_of_day")
    seconds = F.timestamp_diff("SECOND", "a", "b")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, seconds)), F.lit(0)).cast("long")

    time = spells.groupBy("station_id", hour_of_day).agg(
        total(F.col("bikes") > 0).alias("stocked_seconds"), total(F.col("bikes") == 0).alias("empty_seconds")
    )
    left = departures(trips).withColumn("hour", F.date_trunc("hour", "started_at"))
    served = left.join(spells.where("bikes > 0"), ["station_id", "hour"]).where("started_at >= a AND started_at < b")
    counted = served.groupBy("station_id", hour_of_day).agg(F.count(F.lit(1)).alias("departures"))
    found = time.join(counted, ["station_id", "hour_of_day"], "left").fillna(0, ["departures"])
    lost = F.col("empty_seconds") * F.col("departures") / F.nullif("stocked_seconds", F.lit(0))
    return found.withColumn("lost_departures", lost)


def forecast_station_demand(trips: DataFrame, start: dt.datetime = FORECAST_START, weeks: int = 4,
                            own_weight: float = 0.1) -> DataFrame:
    """Expected and actual departures per station for each hour of the week from ``start`` on.

    A station's mean over the past ``weeks``, with each week counting twice as much as
    the one before, is spread over the week as departures of all stations are. Its
    own departures in the same hour of those weeks count with ``own_weight``.
    """
    begin = F.lit(start).cast("timestamp")
    slot = F.floor(F.timestamp_diff("MICROSECOND", begin, F.col("started_at")) / F.lit(3600e6)).cast("int")
    hourly = departures(trips).withColumn("slot", slot).where(F.col("slot").between(-weeks * WEEK, WEEK - 1))
    hourly = hourly.groupBy("station_id", "slot").agg(F.count(F.lit(1)).alias("n"))
    weight = F.pow(F.lit(2.0), F.floor(F.col("slot") / WEEK))
    weights = sum(2.0**-w for w in range(1, weeks + 1))
    past = hourly.where("slot < 0").groupBy("station_id", F.pmod("slot", F.lit(WEEK)).alias("slot")).agg(
        (F.sum(F.col("n") * weight) / weights).alias("own")
    )
    shape = past.groupBy("slot").agg(F.sum("own").alias("all_own"))
    shape = shape.select("slot", (F.col("all_own") / F.sum("all_own").over(Window.partitionBy())).alias("share"))
    stations = past.groupBy("station_id").agg(F.sum("own").alias("week"))
    ahead = stations.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot"))
    known = ahead.join(shape, "slot", "left").join(past, ["station_id", "slot"], "left").join(
        hourly.where("slot >= 0"), ["station_id", "slot"], "left"
    ).fillna(0, ["share", "own", "n"])
    return known.select(
        "station_id",
        (begin + F.make_dt_interval(hours=F.col("slot"))).alias("hour"),
        (F.col("own") * own_weight + F.col("week") * F.col("share") * (1 - own_weight)).alias("forecast"),
        F.col("n").alias("departures"),
    )


def _shares(counts: list[Column], total: Column) -> Column:
    return F.array(*[c / total for c in counts])


def station_usage_groups(trips: DataFrame, k: int = 4) -> DataFrame:
    """Stations grouped by the share of their departures in each hour of the day.

    Groups come from k-means, in which busy stations weigh more. A group's centre is
    the profile of all its departures. With no more than ``k`` different profiles, each is a group.
    """
    hours = [f"h{h}" for h in range(24)]
    stations = departures(trips).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("departures"),
        *[F.count_if(F.hour("started_at") == h).alias(name) for h, name in enumerate(hours)],
    )
    # The fit reads the profiles many times.
    stations = stations.withColumn("profile", _shares([F.col(h) for h in hours], F.col("departures"))).checkpoint()
    profiles = stations.groupBy("profile").agg(F.sum("departures").alias("weight"))
    if profiles.limit(k + 1).count() <= k:
        numbered = profiles.select("profile", (F.row_number().over(Window.orderBy("profile")) - 1).alias("usage_group"))
        grouped = stations.join(numbered, "profile")
    else:
        grouped = _k_means(stations, profiles, k)
    centres = grouped.groupBy("usage_group").agg(
        _shares([F.sum(h) for h in hours], F.sum("departures")).alias("centre")
    )
    squares = F.transform(F.arrays_zip("profile", "centre"), lambda p: F.pow(p["profile"] - p["centre"], F.lit(2)))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return grouped.join(centres, "usage_group").select("station_id", "departures", "usage_group", distance.alias("distance"))


def _k_means(stations: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """The group of each station; a group that stays empty takes over the profile farthest from its own centre."""
    points = profiles.withColumn("features", array_to_vector("profile"))
    fit = KMeans(k=k, maxIter=200, tol=0.0, seed=1, weightCol="weight", predictionCol="usage_group").fit(points)
    grouped = fit.transform(stations.withColumn("features", array_to_vector("profile"))).drop("features")
    centres = [[float(x) for x in centre] for centre in fit.clusterCenters()]
    centre = F.element_at(F.array(*[F.array(*map(F.lit, c)) for c in centres]), F.col("usage_group") + 1)
    squares = F.transform(F.arrays_zip("profile", centre.alias("centre")), lambda p: F.pow(p["profile"] - p["centre"], F.lit(2)))
    far = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    while True:
        # There are more profiles than groups, so while a group is empty another one has several.
        groups = grouped.groupBy("usage_group").agg(
            F.max(F.struct(far.alias("far"), "profile")).alias("farthest"), F.count_distinct("profile").alias("profiles")
        ).collect()
        empty = set(range(k)) - {g.usage_group for g in groups}
        if not empty:
            return grouped
        taken = max((g for g in groups if g.profiles > 1), key=lambda g: g.farthest.far).farthest.profile
        moved = F.col("profile") == F.array(*map(F.lit, taken))
        grouped = grouped.withColumn("usage_group", F.when(moved, F.lit(min(empty))).otherwise(F.col("usage_group")))
