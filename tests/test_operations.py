"""Operations reports against small worked examples; all trips and feed documents are made up for the tests."""

from __future__ import annotations

import datetime as dt

from feeds import feed_rows, info, station, status

from velovault.operators.snapshots import all_snapshot_log
from velovault.plans import operations

T0 = dt.datetime(2024, 1, 1, 10)
SCHEMA = ("trip_id string, source_file string, start_station_id string, end_station_id string, "
          "started_at timestamp, ended_at timestamp")


def at(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def trips(spark, rows):
    return spark.createDataFrame([(f"t{i}", "f", a, b, at(s), at(e)) for i, (a, b, s, e) in enumerate(rows)], SCHEMA)


def feed(spark, docs, name):
    return all_snapshot_log(feed_rows(spark, docs))[0].where(f"feed = '{name}'")


def test_duration_outliers(spark):
    rows = [("a", "b", 0, m) for m in (10, 11, 12, 13, 17, 18)] + [(" A ", "B", 0, -10), ("a", "c", 0, 500), (None, "b", 0, 900)]
    got = operations.trip_duration_outliers(trips(spark, rows)).collect()
    # Sorted: -10 10 11 12 13 17 18; quartiles 10 and 17, so -11 to 38 is usual.
    assert got == []
    got = operations.trip_duration_outliers(trips(spark, [*rows, ("a", "b", 0, 60)])).collect()
    # Sorted: -10 10 11 12 13 17 18 60; quartiles 10 and 17 again.
    assert [(r.trip_id, r.start_station_id, r.minutes, r.low_minutes, r.high_minutes) for r in got] == [("t9", "A", 60, -11, 38)]


def test_fleet_in_use(spark):
    rows = [("a", "b", 0, 30), ("a", "b", 30, 90), ("a", "b", 20, 40), ("a", "b", 5, 5), ("a", "b", 0, None), ("a", "b", 60, 120)]
    got = sorted(operations.fleet_in_use(trips(spark, rows)).collect())
    assert [tuple(r) for r in got] == [(at(0), 2, 80.0), (at(60), 2, 90.0)]


def test_rebalancing_gaps(spark):
    flows = spark.createDataFrame(
        [("S1", at(0), 9, 2), ("S1", at(-60), 1, 0), ("S2", at(0), 1, 1)],
        "station_id string, hour timestamp, departures long, arrivals long",
    )
    stations = [station("1", "s1 "), station("2", "S1"), station("3", "")]
    counts = [{"station_id": s, "num_bikes_available": n} for s, n in (("1", 3), ("1", 50), ("2", 1), ("3", 7), ("9", 7))]
    docs = [("20240101T100000Z", "station_information", info(stations), None), ("20240101T100000Z", "station_status", status(counts), None)]
    got = operations.station_rebalancing_gaps(flows, feed(spark, docs, "station_status"), feed(spark, docs, "station_information"))
    assert {(r.station_id, r.hour): (r.reported_at, r.bikes, r.gap) for r in got.collect()} == {
        ("S1", at(0)): (at(0), 4, 3), ("S1", at(-60)): (None, None, None), ("S2", at(0)): (None, None, None)
    }


def test_service_periods(spark):
    listed = [("100000", "12"), ("110000", "1"), ("120000", "12"), ("130000", "2")]
    docs = [(f"20240101T{t}Z", "station_information", info([station(s, s) for s in ids]), None) for t, ids in listed]
    got = operations.station_service_periods(feed(spark, docs, "station_information"))
    assert sorted(tuple(r)[0:1] + tuple(r)[1:] for r in got.collect()) == [
        ("1", at(0), at(120), at(180), 3), ("2", at(0), at(0), at(60), 1), ("2", at(120), at(180), None, 2)
    ]
