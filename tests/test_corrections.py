"""Corrections of loaded data; all trips, files and feed documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

from feeds import feed_rows, info, station

from velovault import jobs
from velovault.operators.normalize import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from velovault.operators.snapshots import describe_files
from velovault.plans import corrections, history, operations, trips
from velovault.session import new_work_dir, prepare
from velovault.sinks.tables import Warehouse


def _trip(i, file, name="X", day=1):
    known = {"trip_id": f"t{i}", "started_at": day and dt.datetime(2024, 1, day, 9), "start_station_id": "a",
             "end_station_id": "b", "start_station_name": name, "source_file": file}
    return tuple(known.get(c) for c in RAW_TRIP_COLUMNS)


def test_withdrawn_file_leaves_no_trace(spark):
    prepare(spark)
    rows = [_trip(1, "f1", "One"), _trip(1, "f2", "Two"), _trip(2, "f1"), _trip(2, "f1"), _trip(3, "f2", day=2),
            _trip(4, "f1", day=None), _trip(5, "f3", day=3), _trip(5, "f1", day=3)]
    everything = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    stores = [Warehouse(spark, new_work_dir(spark, "withdrawal-test")) for _ in range(2)]
    first, later = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    corrections.load_deliveries(stores[0], everything, first)
    corrections.load_deliveries(stores[1], everything.where("source_file != 'f1'"), later)
    report = {r.model: tuple(r)[1:] for r in corrections.withdraw_file(stores[0], "f1").collect()}
    assert report == {"raw_trips": (2, 1, 3), "hub_trip": (2, 0, 3), "link_trip_start_station": (2, 0, 3),
                      "link_trip_end_station": (2, 0, 3), "sat_trip_informations": (2, 1, 3)}
    for table in report:
        got, want = (s.read(table).drop("load_dts") for s in stores)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    assert stores[0].read("sat_trip_informations").select("load_dts").distinct().count() == 1
    for file in ("f1", "unknown"):
        again = corrections.withdraw_file(stores[0], file).collect()
        assert {tuple(r)[1:] for r in again} == {(0, 0, 3)}


def test_withdrawal_leaves_the_files_of_other_days(spark):
    prepare(spark)
    rows = [_trip(1, "f1"), _trip(2, "f2"), _trip(3, "f2", day=2), _trip(4, "f2", day=3), _trip(4, "f3", "Later", day=3)]
    store = Warehouse(spark, new_work_dir(spark, "withdrawn-day-test"))
    corrections.load_deliveries(store, spark.createDataFrame(rows, RAW_TRIP_SCHEMA), dt.datetime(2024, 2, 1))
    # One shuffle brings each trip together and the trips of a day into few files.
    plan = trips.stored_trips(spark.createDataFrame(rows, RAW_TRIP_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    other_days = lambda t: {f for f in store.read(t).inputFiles() if "2024-01-01" not in f}
    tables = ("raw_trips", *corrections.TRIP_MODELS)
    before = {t: other_days(t) for t in tables}
    report = {tuple(r)[1:] for r in corrections.withdraw_file(store, "f1").collect()}
    assert report == {(1, 0, 3)} and all(before.values())
    assert {t: other_days(t) for t in tables} == before


def test_late_snapshots_find_their_place(spark):
    prepare(spark)
    #: Poll day, landing day and name of a station: polls 2 and 4 land late, the latter makes a later version needless.
    polls = [(1, 1, "A"), (2, 3, "B"), (3, 2, "A"), (4, 6, "C"), (5, 5, "C"), (6, 6, "A"), (7, 5, "A")]
    docs = [(f"2024010{p}T100000Z", "station_information", info([station("1", "s1", name=n), station("2", "s2")]),
             dt.datetime(2024, 1, landed, 12)) for p, landed, n in polls]
    files = describe_files(feed_rows(spark, docs))
    store = Warehouse(spark, new_work_dir(spark, "late-test"))
    for landed, _ in itertools.groupby(sorted(p[1] for p in polls)):
        day = dt.date(2024, 1, landed)
        new = files.where(f"to_date(landed_at) = '{day}'").select("snapshot", "ts", "doc")
        corrections.load_landing_day(store, new, day)
        corrections.load_landing_day(store, new, day)  # changes nothing
        so_far = history.sat_station_history_per_key(files.where(f"to_date(landed_at) <= '{day}'"))
        assert sorted(corrections.as_satellite(store.read(corrections.HISTORY)).collect()) == sorted(so_far.collect())
    log = [tuple(r)[1:] for r in store.read(corrections.HISTORY_LOG).orderBy("day").collect()]
    assert log == [(1, 0, 2, 0), (1, 0, 0, 0), (1, 1, 2, 0), (2, 0, 2, 0), (2, 2, 2, 2)]


def test_bikes_moved_between_rides(spark):
    def ride(i, bike, start, end, at, to):
        hour = lambda h: h and dt.datetime(2024, 1, 1, h)
        known = {"trip_id": f"t{i}", "rideable_type": bike, "started_at": hour(start), "ended_at": hour(end), "start_lat": at,
                 "start_lng": -74.0, "end_lat": to, "end_lng": -74.0, "start_station_id": f"s{i}", "end_station_id": f"e{i}"}
        return tuple(known.get(c) for c in RAW_TRIP_COLUMNS)

    rows = [ride(1, "7", 1, 2, 40.7, 40.8), ride(2, "7", 3, 4, 40.9, 40.7), ride(3, "7", 5, None, 40.7, 40.7),
            ride(4, "7", 6, 7, 41.0, 0.0), ride(5, "7", 8, 9, 41.0, 41.0), ride(6, None, 1, 2, 1.0, 2.0), ride(7, "8", 9, 10, 3.0, 3.0)]
    found = operations.bike_relocations(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)).collect()
    assert [(r.trip_id, r.bike_id, r.from_station_id, r.to_station_id, r.found_at.hour) for r in found] == [("t2", "7", "e1", "s2", 3)]
    assert abs(found[0].distance_km - 11.12) < 0.01


def test_newest_polled_directory_is_loaded(spark, tmp_path):
    home = new_work_dir(spark, "feed-folder-test")
    assert jobs.load_feed_folder(spark, str(tmp_path), home).count() == 0
    for poll, feed, doc in [("20240101T100000Z", "system_regions", "{}"), ("20240102T100000Z", "station_status", '{"last_updated": "0"}\n'),
                            ("20240102T100000Z", "station_information", "{cut"), ("20240102T100000Z", "other", "{}")]:
        (tmp_path / "gbfs" / poll).mkdir(parents=True, exist_ok=True)
        (tmp_path / "gbfs" / poll / f"{feed}.json").write_text(doc)
    (tmp_path / "gbfs" / "zzz").write_text("no directory")
    for load in (1, 2):
        rows = jobs.load_feed_folder(spark, str(tmp_path), home).collect()
        assert [tuple(r) for r in rows] == [("station_status", "20240102T100000Z", dt.datetime(1970, 1, 1), '{"last_updated": "0"}\n')]
        store = Warehouse(spark, home)
        assert store.read("gbfs_station_status").count() == store.read("snapshot_rejects").count() == load


def test_published_runs(spark, small):
    home = new_work_dir(spark, "publish-test")
    times = jobs.RUN_TIMES[:2]
    report = jobs.publish_scheduled_runs(spark, small, home, times)
    assert report.count() == 14
    store, last = Warehouse(spark, home), {r.model: r for r in report.where(report.load_time == times[1]).collect()}
    assert last["fct_trips"].rows == store.read("fct_trips").count() == store.read("hub_trip").count() == last["stg_trips"].rows
    assert last["dim_station"].rows == store.read("hub_station").count() and last["dim_region"].rows == store.read("hub_region").count()
    assert last["stg_trips"].failures == 0 and trips.RAW_TRIPS not in last
