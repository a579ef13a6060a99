"""Demand reports against worked examples and brute force; all trips and feed documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from feeds import feed_rows, info, station, status

from velovault import jobs
from velovault.operators.snapshots import all_snapshot_log
from velovault.plans import demand, reports

TRIPS = "start_station_id string, started_at timestamp"


def at(hour, minute=0, day=1):
    return dt.datetime(2024, 1, day, hour, minute)


def test_lost_demand(spark):
    docs = []
    for time, bikes in (("100000", 2), ("103000", 0), ("113000", 1), ("120000", 5)):
        counts = [{"station_id": "1", "num_bikes_available": bikes}, {"station_id": "2", "num_bikes_available": 0}]
        docs.append((f"20240101T{time}Z", "station_information", info([station("1", "s1"), station("2", "S2")]), None))
        docs.append((f"20240101T{time}Z", "station_status", status(counts), None))
    log = all_snapshot_log(feed_rows(spark, docs))[0]
    times = [at(9, 59), at(10), at(10, 29), at(10, 30), at(11, 40), at(12), None]
    trips = spark.createDataFrame([(" S1", t) for t in times] + [(None, at(10))], TRIPS)
    got = demand.station_lost_demand(trips, log.where("feed = 'station_status'"), log.where("feed = 'station_information'"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("S1", 10, 1800, 1800, 2, 2.0), ("S1", 11, 1800, 1800, 1, 1.0), ("S2", 10, 0, 3600, 0, None), ("S2", 11, 0, 3600, 0, None)
    ]


def test_forecast_beats_the_mean_and_ignores_the_future(spark, medium):
    trips = jobs.trip_fields(spark, medium).select("start_station_id", "started_at").persist()
    start = demand.FORECAST_START
    got = demand.forecast_station_demand(trips, start).toPandas()
    assert not got.duplicated(["station_id", "hour"]).any()
    assert (got.groupby("station_id").size() == 168).all() and got.hour.min() == start and (got.forecast >= 0).all()
    past = trips.where((trips.started_at < start) & (trips.started_at >= start - dt.timedelta(days=28)))
    means = demand.departures(past).groupBy("station_id").count().toPandas().set_index("station_id")["count"] / 672
    assert set(means.index) == set(got.station_id)
    mean = got.station_id.map(means)
    assert ((got.forecast - got.departures) ** 2).sum() < ((mean - got.departures) ** 2).sum()
    unseen = demand.forecast_station_demand(past, start).toPandas()
    merged = got.merge(unseen, on=["station_id", "hour"], suffixes=("", "_unseen"))
    assert len(merged) == len(got) and (abs(merged.forecast - merged.forecast_unseen) < 1e-9).all()
    assert (unseen.departures == 0).all()


def test_usage_groups(spark):
    rnd = random.Random(5)
    peaks = [8, 13, 18, 23]
    hours = {f"S{i}": [min(23, max(0, round(rnd.gauss(peaks[i % 4], 1.5)))) for _ in range(5 + i)] for i in range(60)}
    trips = spark.createDataFrame([(s, at(h)) for s, hs in hours.items() for h in hs], TRIPS)
    got = {r.station_id: r for r in demand.station_usage_groups(trips, k=4).collect()}
    assert set(got) == set(hours) and {r.usage_group for r in got.values()} == {0, 1, 2, 3}

    def profile(hs):
        return [hs.count(h) / len(hs) for h in range(24)]

    centres = [profile([h for s, hs in hours.items() if got[s].usage_group == g for h in hs]) for g in range(4)]
    for s, hs in hours.items():
        distances = [math.dist(profile(hs), c) for c in centres]
        assert abs(got[s].distance - distances[got[s].usage_group]) < 1e-9
        assert got[s].distance <= min(distances) + 1e-9


def test_few_profiles_are_groups_of_their_own(spark):
    trips = spark.createDataFrame([("a", at(8)), ("b", at(8)), ("b", at(8, 5)), ("c", at(9))], TRIPS)
    got = {r.station_id: (r.usage_group, r.distance) for r in demand.station_usage_groups(trips, k=4).collect()}
    assert got["A"] == got["B"] and {got["A"], got["C"]} == {(0, 0.0), (1, 0.0)}
    assert demand.station_usage_groups(trips.limit(0)).count() == 0


def test_orphans_find_their_station(spark):
    orphans = spark.createDataFrame([("X", 2, 1), ("Y", 1, 0)], "station_id string, start_trips long, end_trips long")
    raw = spark.createDataFrame(
        [("x", 40.0, -74.0, "k", 41.0, -74.0), ("X ", 0.0, -74.0, "x", 40.2, -74.0), ("y", None, -74.0, None, 40.0, -74.0)],
        "start_station_id string, start_lat double, start_lng double, end_station_id string, end_lat double, end_lng double",
    )
    old = [station("b", lat=40.1, lon=-74.0, name="Old place")]
    new = [station("b", lat=40.3, lon=-74.0, name="New"), station("c", "", lat=40.3, lon=-74.0), station("a", lat=None)]
    docs = [("20240101T100000Z", "station_information", info(old), None), ("20240102T100000Z", "station_information", info(new), None)]
    got = reports.match_orphan_stations(orphans, raw, all_snapshot_log(feed_rows(spark, docs))[0])
    x, y = sorted(tuple(r) for r in got.collect())
    assert x[:4] == ("X", 3, "b", "New") and abs(x[4] - math.radians(0.2) * 6371) < 1e-3
    assert y == ("Y", 1, None, None, None)
