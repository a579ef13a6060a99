"""Trip normalisation, the keyed upsert and staging, on small hand-built files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velovault.plans import staging, trips
from velovault.session import new_work_dir, prepare
from velovault.sinks.tables import Warehouse

CURRENT = "ride_id string, started_at string, ended_at string, start_station_id string, start_station_name string, " \
    "end_station_id string, end_station_name string, start_lat string, start_lng string, end_lat string, " \
    "end_lng string, member_casual string, rideable_type string, source_file string"


def current(spark, rows):
    return spark.createDataFrame(rows, CURRENT)


def legacy(spark, rows):
    # Legacy export headers in another column order, with the spaced names of old files.
    schema = "`usertype` string, `bikeid` string, `Stoptime` string, ` starttime` string, `start station id` string, " \
        "`end station id` string, `start station latitude` string, `start station longitude` string, " \
        "`end station latitude` string, `end station longitude` string, source_file string"
    return spark.createDataFrame(rows, schema)


def test_layouts_land_by_name(spark):
    prepare(spark)
    cur = current(spark, [("r1", "2024-01-01 08:00:00", "2024-01-01 08:10:30.500", "5329.10", "Alpha", "HB101",
                           "Beta", "40.75", "-74.0", "40.74", "-74.03", "member", "classic_bike", "a.csv")])
    old = legacy(spark, [("Subscriber", "15839", "1/1/2024 8:20:00", "1/1/2024 8:00", "5329.1", "HB101",
                          "40.75", "-74.0", "x", "-74.03", "b.csv")])
    rows = {r["source_file"]: r for r in trips.normalise_trip_rows([cur, old]).collect()}
    a, b = rows["a.csv"], rows["b.csv"]
    assert a["trip_id"] == "08885725f0a3d9fdfa887029e3df34e8"
    assert a["duration_seconds"] == 630
    assert b["member_casual"] == "member" and b["rideable_type"] == "15839"
    assert b["started_at"] == dt.datetime(2024, 1, 1, 8, 0) and b["duration_seconds"] == 1200
    assert b["start_station_id"] == "5329.1" and b["end_lat"] is None and b["start_station_name"] is None


def test_bad_and_reversed_times(spark):
    prepare(spark)
    cur = current(spark, [
        ("r1", "2024-01-01 08:00:00", "junk", "A", None, "B", None, None, None, None, None, None, "x", "f.csv"),
        ("r2", "2024-01-01 08:00:01.200", "2024-01-01 08:00:00", "A", None, "B", None, None, None, None, None,
         "Customer", "x", "f.csv"),
    ])
    got = {r["ended_at"] is None: r for r in trips.normalise_trip_rows([cur]).collect()}
    assert got[True]["duration_seconds"] == 0 and got[True]["member_casual"] is None
    assert got[False]["duration_seconds"] == -1 and got[False]["member_casual"] == "casual"


def test_upsert_keeps_first_file_columns_and_last_file_name(spark):
    prepare(spark)
    row = ("r", "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "Alpha", "B", "Beta", "1", "2", "3", "4",
           "member", "classic_bike")
    rows = trips.normalise_trip_rows([current(spark, [row + ("b.csv",), (row[:4] + ("ALPHA",) + row[5:]) + ("a.csv",)])])
    out = trips.reduce_trips(rows).collect()
    assert len(out) == 1
    assert out[0]["start_station_name"] == "ALPHA" and out[0]["source_file"] == "b.csv"


def test_store_merge_is_order_independent_and_idempotent(spark):
    prepare(spark)
    base = ("r", "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "Alpha", "B", "Beta", "1", "2", "3", "4",
            "member", "classic_bike")
    a = current(spark, [base + ("a.csv",)])
    b = current(spark, [base[:4] + ("Renamed",) + base[5:] + ("b.csv",),
                        ("s", "2024-01-02 08:00:00", None, "C", None, None, None, None, None, None, None, None, None, "b.csv")])
    results = []
    for order in ([a, b], [b, a], [b, a, b]):
        store = Warehouse(spark, new_work_dir(spark, "merge-test"))
        for batch in order:
            out = trips.merge_into_store(store, trips.normalise_trip_rows([batch]))
        results.append(sorted(tuple(r) for r in out.collect()))
    both = sorted(tuple(r) for r in trips.reduce_trips(trips.normalise_trip_rows([a, b])).collect())
    assert results[0] == results[1] == results[2] == both
    names = {r[0]: r for r in both}
    assert any(r[4] == "Alpha" and r[14] == "b.csv" for r in both)
    assert len(names) == 2


def test_load_order_upsert_updates_two_columns(spark):
    prepare(spark)
    base = ("r", "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "Alpha", "B", "Beta", "1", "2", "3", "4",
            "member", "classic_bike")
    other_day = ("s", "2024-01-02 08:00:00") + base[2:]
    first = trips.normalise_trip_rows([current(spark, [base + ("z.csv",), other_day + ("z.csv",)])])
    later = trips.normalise_trip_rows([current(spark, [base[:4] + ("Renamed",) + base[5:] + ("a.csv",)])])
    store = Warehouse(spark, new_work_dir(spark, "upsert-test"))
    before = set(trips.upsert_in_load_order(store, [first]).inputFiles())
    after = trips.upsert_in_load_order(store, [later])
    out = {r["started_at"].day: r for r in after.collect()}
    assert len(out) == 2 and out[1]["start_station_name"] == "Alpha" and out[1]["source_file"] == "a.csv"
    assert out[2]["source_file"] == "z.csv"
    assert {f for f in before if "2024-01-02" in f} == {f for f in after.inputFiles() if "2024-01-02" in f}


def test_cutoff(spark):
    prepare(spark)
    rows = current(spark, [
        ("r1", "2024-01-02 23:59:59.999", None, "A", None, None, None, None, None, None, None, None, None, "f.csv"),
        ("r2", "2024-01-03 00:00:00", None, "A", None, None, None, None, None, None, None, None, None, "f.csv"),
        ("r3", None, None, "A", None, None, None, None, None, None, None, None, None, "f.csv"),
    ])
    raw = trips.reduce_trips(trips.normalise_trip_rows([rows]))
    assert staging.stg_trips(raw).count() == 1
    assert staging.stg_trips(raw, cutoff=None).count() == 3
    kept = staging.stg_trips(raw).first()
    assert kept["started_at"] == dt.datetime(2024, 1, 2, 23, 59, 59, 999000)


def test_duplicate_report_and_validation(spark):
    prepare(spark)
    row = ("r", "2024-01-01 08:00:00", "2024-01-01 07:00:00", "A", "Alpha", "B", "Beta", "x", "2", "3", "4",
           "member", "classic_bike")
    df = current(spark, [row + ("a.csv",), row + ("a.csv",), row[:4] + ("Other",) + row[5:] + ("b.csv",)])
    rows = trips.normalise_trip_rows([df], keep_raw=True)
    report = trips.duplicate_trip_report(rows).collect()
    assert len(report) == 1
    r = report[0]
    assert (r["copies"], r["files"], r["first_file"], r["last_file"], r["conflicting"]) == (3, 2, "a.csv", "b.csv", True)
    reasons = sorted(r["reason"] for r in trips.validate_trip_rows(rows).collect())
    assert reasons == ["bad_coordinate"] * 3 + ["ends_before_start"] * 3
    counts = {r["source_file"]: r["rows_read"] for r in trips.trip_load_counts(rows).collect()}
    assert counts == {"a.csv": 2, "b.csv": 1}
    assert rows.where(F.col("trip_id").isNull()).count() == 0
