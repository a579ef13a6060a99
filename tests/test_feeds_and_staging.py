"""Snapshot logs, feed staging and feed reports on made-up documents."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feeds import feed_rows, info, regions, station, status
from velovault.operators.snapshots import all_snapshot_log, describe_files, latest_snapshot_log
from velovault.plans import feeds, staging
from velovault.session import prepare

NOW = dt.datetime(2024, 2, 1)


def test_snapshot_time_and_quarantine(spark):
    prepare(spark)
    files = feed_rows(spark, [
        ("20240101T000000Z", "station_information", info([], last_updated=1704067200), None),
        ("20240101T000000Z", "system_regions", {"last_updated": "1704067300", "data": {"regions": []}}, None),
        ("20240101T000000Z", "station_status", '{"data": {"stations": [', None),
        ("20240102T000000Z", "station_status", status([]), None),
        ("20240102T000000Z", "system_information", {"data": {}}, None),
    ])
    d = {r["path"]: r for r in describe_files(files).collect()}
    assert d["gbfs/20240101T000000Z/station_information.json"]["ts_source"] == "last_updated"
    assert d["gbfs/20240101T000000Z/system_regions.json"]["ts"] == dt.datetime(2024, 1, 1, 0, 1, 40)
    assert d["gbfs/20240102T000000Z/station_status.json"]["ts"] == dt.datetime(2024, 1, 2)
    assert d["gbfs/20240101T000000Z/station_status.json"]["parses"] is False
    log, quarantine = all_snapshot_log(files)
    assert log.count() == 3 and [r["feed"] for r in quarantine.collect()] == ["station_status"]
    latest, rejected = latest_snapshot_log(files, NOW)
    assert [(r["feed"], r["ts"]) for r in latest.collect()] == [("station_status", NOW)]
    assert rejected.count() == 0
    complete = {r["snapshot"]: r for r in feeds.snapshot_completeness(files).collect()}
    assert complete["20240101T000000Z"]["missing"] == "system_information"
    assert complete["20240101T000000Z"]["unparsable"] == 1
    assert complete["20240102T000000Z"]["missing"] == "station_information,system_regions"


def test_newest_directory_does_not_fall_back(spark):
    prepare(spark)
    files = feed_rows(spark, [
        ("20240101T000000Z", "system_regions", regions([("1", "A")]), None),
        ("20240102T000000Z", "station_information", info([]), None),
    ])
    latest, _ = latest_snapshot_log(files, NOW)
    assert [r["feed"] for r in latest.collect()] == ["station_information"]


def _docs(spark, stations, status_items=(), region_items=(("12", "North"),)):
    files = feed_rows(spark, [
        ("20240101T000000Z", "station_information", info(stations), None),
        ("20240101T000000Z", "station_status", status(list(status_items)), None),
        ("20240101T000000Z", "system_regions", regions(region_items), None),
    ])
    log, _ = latest_snapshot_log(files, NOW)
    return log


def test_station_information_staging(spark):
    prepare(spark)
    log = _docs(spark, [
        station("1", "HB101", capacity=""),
        station("2", "", capacity="7", has_kiosk=1, rental_methods=[]),
        station("3"),
        station("4", "HB104", has_kiosk=0, rental_methods=["KEY", "KEY"]),
        station("5", "HB105", region_id=""),
    ])
    rows = {r["station_id"]: r for r in staging.stg_station_information(staging.feed_docs(log, "station_information")).collect()}
    assert set(rows) == {"1", "2", "4", "5"}
    assert rows["1"]["capacity"] is None and rows["2"]["capacity"] == 7
    assert rows["2"]["short_name"] is None and rows["2"]["has_kiosk"] is True and rows["2"]["rental_methods"] == []
    assert rows["4"]["has_kiosk"] is False and rows["4"]["rental_methods"] == ["KEY", "KEY"]
    assert rows["5"]["region_id"] is None


def test_bad_capacity_fails_the_job(spark):
    prepare(spark)
    log = _docs(spark, [station("1", "HB101", capacity="x")])
    with pytest.raises(Exception):
        staging.stg_station_information(staging.feed_docs(log, "station_information")).collect()


def test_methods_gather_across_documents_with_the_same_short_name(spark):
    prepare(spark)
    files = feed_rows(spark, [
        ("20240101T000000Z", "station_information", info([station("1", "HB101")]), None),
        ("20240102T000000Z", "station_information", info([station("1", "HB101")]), None),
    ])
    log, _ = all_snapshot_log(files)
    rows = staging.stg_station_information(staging.feed_docs(log, "station_information")).collect()
    assert [r["rental_methods"] for r in rows] == [["KEY", "KEY"], ["KEY", "KEY"]]


def test_status_staging_keeps_known_stations(spark):
    prepare(spark)
    log = _docs(
        spark,
        [station("1", "HB101"), station("2", "")],
        status_items=[
            {"station_id": "1", "num_bikes_available": 3, "num_docks_available": "", "is_renting": 1,
             "is_installed": "true", "is_returning": 0, "last_reported": 1704067200},
            {"station_id": "2", "num_bikes_available": 1},
            {"station_id": "test-dock", "num_bikes_available": 1},
        ],
    )
    info_rows = staging.stg_station_information(staging.feed_docs(log, "station_information"))
    out = staging.stg_station_status(staging.feed_docs(log, "station_status"), info_rows).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["short_name"], r["num_bikes_available"], r["num_docks_available"]) == ("HB101", 3, None)
    assert (r["is_renting"], r["is_installed"], r["is_returning"]) == (True, True, False)
    assert r["last_reported"] == dt.datetime(2024, 1, 1)


def test_validate_snapshot_files(spark):
    prepare(spark)
    files = feed_rows(spark, [
        ("20240101T000000Z", "station_information", info([station("1", "A", lat="north")]), None),
        ("20240101T000000Z", "station_status", {"data": {"stations": {"x": 1}}}, None),
        ("20240101T000000Z", "system_regions", "{not json", None),
        ("20240101T000000Z", "system_information", {"data": {}}, None),
        ("20240102T000000Z", "station_information", info([station("1", "A", capacity="")]), None),
    ])
    got = {r["path"].split("/")[1] + "/" + r["feed"]: r["reason"] for r in feeds.validate_snapshot_files(files).collect()}
    assert got == {
        "20240101T000000Z/station_information": "bad_value",
        "20240101T000000Z/station_status": "no_array",
        "20240101T000000Z/system_regions": "not_json",
    }


def test_feed_freshness(spark):
    prepare(spark)
    files = feed_rows(spark, [
        ("20240101T000000Z", "station_information", info([]), None),
        ("20240101T100000Z", "station_status", status([]), None),
    ])
    log, _ = all_snapshot_log(files)
    out = {r["feed"]: r for r in feeds.feed_freshness(log, dt.datetime(2024, 1, 1, 12), dt.timedelta(hours=2),
                                                       dt.timedelta(hours=6)).collect()}
    assert out["station_information"]["status"] == "error" and out["station_information"]["age_seconds"] == 43200
    assert out["station_status"]["status"] == "pass"
    assert out["system_regions"]["status"] == "error" and out["system_regions"]["latest_ts"] is None
    with pytest.raises(AssertionError):
        feeds.assert_fresh(feeds.feed_freshness(log, NOW, dt.timedelta(hours=2), dt.timedelta(hours=6)))
    assert F is not None
