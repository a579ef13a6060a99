"""Loads that go on from an existing warehouse; all trips, files and feed documents are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from feeds import feed_rows, info, regions, station

from velovault import jobs
from velovault.operators.normalize import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from velovault.operators.snapshots import all_snapshot_log
from velovault.plans import scheduled, trips, vault
from velovault.session import new_work_dir, prepare
from velovault.sinks.tables import Warehouse

MONDAYS = [dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15)]


def _inputs(spark):
    def trip(i, day):
        known = {"trip_id": f"t{i}", "started_at": dt.datetime(2024, 1, day, 9), "start_station_id": "a", "end_station_id": "b"}
        return tuple(known.get(c) for c in RAW_TRIP_COLUMNS)

    docs = []
    for day, name in ((1, "Old"), (2, "New"), (9, "Old"), (10, "Old")):
        stations = [station("1", "A", name=name), station("2", "a ", region_id="")]
        docs.append((f"202401{day:02d}T100000Z", "station_information", info(stations), None))
        docs.append((f"202401{day:02d}T100000Z", "system_regions", regions([("12", "Centre")]), None))
    raw = spark.createDataFrame([trip(1, 2), trip(2, 8), trip(3, 9), trip(4, 20)], RAW_TRIP_SCHEMA)
    return raw, all_snapshot_log(feed_rows(spark, docs))[0]


def _log(df):
    return {(r.load_time, r.model): (r.rows_added, r.rows_total) for r in df.collect()}


def test_runs_add_only_what_is_new(spark, monkeypatch):
    prepare(spark)
    raw, docs = _inputs(spark)
    store = Warehouse(spark, new_work_dir(spark, "runs-test"))
    scheduled.load_run(store, raw, docs, MONDAYS[0], MONDAYS[0].date())

    append = Warehouse.append

    def breaks_off(self, name, df, by=None):
        if name == scheduled.LOG:
            raise OSError("made up for the test")
        return append(self, name, df)

    # All tables are written, but not yet the log; the next run takes it from there.
    monkeypatch.setattr(Warehouse, "append", breaks_off)
    with pytest.raises(OSError):
        scheduled.load_run(store, raw, docs, MONDAYS[1], MONDAYS[1].date())
    monkeypatch.setattr(Warehouse, "append", append)
    log = _log(scheduled.load_run(store, raw, docs, MONDAYS[1], MONDAYS[1].date()))
    first, second = MONDAYS
    assert (log[first, "hub_trip"], log[second, "hub_trip"]) == ((1, 1), (2, 3))
    assert (log[first, "hub_station"], log[second, "hub_station"]) == ((1, 1), (0, 1))
    assert (log[first, "link_station_region"], log[second, "link_station_region"]) == ((1, 1), (0, 1))
    # Both elements of a document share a key, and their names differ: each is a change.
    single = Warehouse(spark, new_work_dir(spark, "single-run-test"))
    at_once = _log(scheduled.load_run(single, raw, docs, second, second.date()))
    assert {m: n for (t, m), (_, n) in log.items() if t == second} == {m: n for (_, m), (_, n) in at_once.items()}
    assert at_once[second, "sat_station_information"] == (8, 8)
    assert _log(scheduled.load_run(store, raw, docs, second, second.date())) == log


def test_runs_over_the_same_trips_go_on_where_the_last_one_ended(spark):
    prepare(spark)
    raw, docs = _inputs(spark)
    store = Warehouse(spark, new_work_dir(spark, "go-on-test"))

    def run(monday, version):
        log = _log(scheduled.load_run(store, raw, docs, monday, monday.date(), version))
        return log[monday, "hub_trip"]

    state = lambda version, cutoff: scheduled.trips_to_load(store, version, cutoff.date())[:2]
    later = [MONDAYS[1] + dt.timedelta(weeks=w) for w in (0, 1, 2)]
    assert state("one", MONDAYS[0]) == (None, False)
    assert run(MONDAYS[0], "one") == (1, 1)
    # Only later trips are read, and none of them needs to be looked up; another version may hold earlier ones.
    assert state("one", later[0]) == ("2024-01-08", True) and state("two", later[0]) == (None, False)
    assert run(later[0], "one") == (2, 3)
    # Another load brings the last trip too early: from now on trips are looked up.
    store.append("hub_trip", vault.hub_trip(raw.where("trip_id = 't4'")))
    assert state("one", later[1]) == ("2024-01-15", False)
    assert run(later[1], "one") == (1, 4) and run(later[2], "one") == (0, 4) and run(later[2], "two") == (0, 4)
    assert store.read("link_trip_end_station").count() == store.read("sat_trip_informations").count() == 4


LOADS = ["hub_station", "link_trip_start_station", "sat_station_information", "sat_station_history_per_key",
         "sat_station_status", "load_raw_trips", "load_all_snapshots", "load_weather_raw", "upsert_weather_daily"]


@pytest.mark.parametrize("name", LOADS)
def test_second_load_adds_nothing(spark, small, name):
    home = new_work_dir(spark, "second-load-test")
    load = getattr(jobs, name)
    first = load(spark, small, warehouse_dir=home).count()
    assert 0 < first == load(spark, small, warehouse_dir=home).count()


def test_trip_hub_grows_with_the_cutoff(spark, small):
    home = new_work_dir(spark, "cutoff-test")
    jobs.hub_trip(spark, small, warehouse_dir=home)
    later = dt.datetime(2024, 3, 1)
    table = jobs.hub_trip(spark, small, warehouse_dir=home, load_dts=later, cutoff=None)
    assert table.count() == table.select("bk_trip_id").distinct().count() == jobs.raw_trips(spark, small).count()
    assert {r[0] for r in table.select("load_dts").distinct().collect()} == {jobs.LOAD_DTS, later}


HEADER = "ride_id,started_at,ended_at,start_station_id,start_station_name,end_station_id,member_casual"


def test_trip_folder(spark, tmp_path):
    ride = "r,2024-01-01 08:00:00,2024-01-01 08:10:00,A,{},B,member"
    other = "r,2024-01-02 08:00:00,,A,,B,member"
    (tmp_path / "trips" / "deeper").mkdir(parents=True)
    (tmp_path / "a.csv").write_text("\n".join([HEADER, ride.format('"First, street"'), ride.format("First")]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join([HEADER, ride.format("Later"), other]) + "\n")
    (tmp_path / "c.csv").write_text(HEADER + "\n")
    (tmp_path / "notes.txt").write_text("no trips")
    (tmp_path / "trips" / "deeper" / "d.csv").write_text(HEADER + "\n" + other + "\n")
    legacy = "starttime,stoptime,start station id,end station id,usertype\n2024-01-02 08:00:00,,A,B,Subscriber\n"
    (tmp_path / "trips" / "a.csv").write_text(legacy)
    home = new_work_dir(spark, "trip-folder-test")
    report = jobs.load_trip_folder(spark, str(tmp_path), home)
    assert sorted(tuple(r) for r in report.collect()) == [("a.csv", 2, 1, 0), ("b.csv", 2, 1, 1), ("c.csv", 0, 0, 0), ("trips/a.csv", 1, 0, 1)]
    stored = trips.raw_trip_view(Warehouse(spark, home)).orderBy("started_at").collect()
    assert [(r.start_station_name, r.source_file) for r in stored] == [("First", "b.csv"), (None, "a.csv")]
    again = jobs.load_trip_folder(spark, str(tmp_path), home)
    assert again.agg({"trips_added": "sum"}).first()[0] == 0
    assert trips.raw_trip_view(Warehouse(spark, home)).orderBy("started_at").collect() == stored


def test_line_breaks_in_quoted_fields(spark, tmp_path):
    ride = 'r,2024-01-01 08:00:00,2024-01-01 08:10:00,A,{},B,member'
    (tmp_path / "plain + one.csv").write_text("\n".join([HEADER, ride.format('"Say ""hi"", now"')]) + "\n")
    (tmp_path / "broken.csv").write_text("\n".join([HEADER, ride.format('"First\nstreet"').replace("A", "C", 1)]) + "\n")
    (tmp_path / "empty.csv").write_text("")
    home = new_work_dir(spark, "line-break-test")
    report = jobs.load_trip_folder(spark, str(tmp_path), home)
    assert sorted(tuple(r) for r in report.collect()) == [("broken.csv", 1, 1, 0), ("empty.csv", 0, 0, 0), ("plain + one.csv", 1, 1, 0)]
    names = {r.start_station_name for r in trips.raw_trip_view(Warehouse(spark, home)).collect()}
    assert names == {"First\nstreet", 'Say "hi", now'}


def test_a_new_day_leaves_the_files_of_other_days(spark, tmp_path):
    home = new_work_dir(spark, "one-day-test")
    for day, station in ((1, "A"), (2, "A"), (2, "C")):
        folder = tmp_path / f"{day}{station}"
        folder.mkdir()
        (folder / f"{station}.csv").write_text(f"{HEADER}\nr,2024-01-0{day} 08:00:00,,{station},,B,member\nr,,,{station},,,\n")
    day_files = lambda day: {f for f in Warehouse(spark, home).read(trips.RAW_TRIPS).inputFiles() if f"2024-01-0{day}" in f}
    jobs.load_trip_folder(spark, str(tmp_path / "1A"), home)
    first = day_files(1)
    jobs.load_trip_folder(spark, str(tmp_path / "2A"), home)
    second = day_files(2)
    jobs.load_trip_folder(spark, str(tmp_path / "2C"), home)
    assert first and day_files(1) == first
    assert second and not day_files(2) & second
    # A trip without a start has a part of its own.
    stored = trips.raw_trip_view(Warehouse(spark, home)).groupBy("start_station_id").count().collect()
    assert {tuple(r) for r in stored} == {("A", 3), ("C", 2)}


def test_folder_without_trips(spark, tmp_path):
    home = new_work_dir(spark, "empty-folder-test")
    assert jobs.load_trip_folder(spark, str(tmp_path), home).count() == 0
    table = trips.raw_trip_view(Warehouse(spark, home))
    assert table.columns == RAW_TRIP_COLUMNS and table.count() == 0
