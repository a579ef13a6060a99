"""Hubs, links, satellites, per-key history, checks and dimensions on made-up rows."""

from __future__ import annotations

import datetime as dt

from feeds import feed_rows, info, regions, station
from velovault.operators.snapshots import all_snapshot_log
from velovault.plans import history, marts, staging
from velovault.operators import vault as OV
from velovault.plans import vault as V
from velovault.session import prepare

LOAD = dt.datetime(2024, 2, 1)


def stg(spark, stations):
    files = feed_rows(spark, [("20240101T000000Z", "station_information", info(stations), None)])
    log, _ = all_snapshot_log(files)
    return staging.stg_station_information(staging.feed_docs(log, "station_information"))


def test_hub_keeps_raw_keys_unless_deduped(spark):
    prepare(spark)
    s = stg(spark, [station("1", "HB101"), station("2", " hb101"), station("3", "HB101"), station("4", None)])
    hub = V.hub_station(s, LOAD).collect()
    assert sorted(r["bk_station_id"] for r in hub) == [" hb101", "HB101"]
    assert len({r["h_station_hashkey"] for r in hub}) == 1
    deduped = V.hub_station(s, LOAD, dedupe=True).collect()
    assert [r["bk_station_id"] for r in deduped] == [" hb101"]
    assert V.hub_station(s, LOAD, target=V.hub_station(s, LOAD)).count() == 0


def test_links_keep_repeats_and_skip_known_keys(spark):
    prepare(spark)
    s = stg(spark, [station("1", "5329.10", region_id="71"), station("2", "5329.10", region_id="71"),
                    station("3", "X", region_id="")])
    links = V.link_station_region(s, LOAD)
    rows = links.collect()
    assert len(rows) == 2 and rows[0]["l_station_region_hashkey"] == "e416cc57c84feac4ac67bc602998a2a8"
    assert V.link_station_region(s, LOAD, target=links).count() == 0


def test_global_and_per_key_change_detection(spark):
    prepare(spark)
    names = ["A", "B", "A"]
    files = feed_rows(spark, [
        (f"2024010{i + 1}T000000Z", "station_information", info([station("1", "HB101", name=n)]), None)
        for i, n in enumerate(names)
    ])
    log, _ = all_snapshot_log(files)
    docs = staging.feed_docs(log, "station_information")
    target = None
    for snap in sorted(r[0] for r in log.select("snapshot").distinct().collect()):
        one = staging.stg_station_information(docs.where(docs.snapshot == snap))
        rows = V.sat_station_information(one, LOAD, target=target)
        target = rows if target is None else target.unionByName(rows)
    assert target.count() == 2
    per_key = history.sat_station_history_per_key(docs).collect()
    assert [r["name"] for r in sorted(per_key, key=lambda r: r["load_dts"])] == ["A", "B", "A"]


def test_new_region_reusing_a_name(spark):
    prepare(spark)
    files = feed_rows(spark, [
        ("20240101T000000Z", "system_regions", regions([("1", "North")]), None),
        ("20240102T000000Z", "system_regions", regions([("1", "North"), ("2", "North")]), None),
    ])
    log, _ = all_snapshot_log(files)
    docs = staging.feed_docs(log, "system_regions")
    first = V.sat_region_information(staging.stg_system_regions(docs.where(docs.snapshot == "20240101T000000Z")), LOAD)
    later = staging.stg_system_regions(docs.where(docs.snapshot == "20240102T000000Z"))
    assert V.sat_region_information(later, LOAD, target=first).count() == 0
    assert history.sat_region_history_per_key(docs).count() == 2


def test_dimension_multiplies_versions_and_fact_keeps_unmatched_trips(spark):
    prepare(spark)
    s = stg(spark, [station("1", "HB101", region_id="99")])
    hub = V.hub_station(s, LOAD)
    sat = V.sat_station_information(s, LOAD).unionByName(
        V.sat_station_information(stg(spark, [station("1", "HB101", name="Renamed")]), LOAD)
    )
    dim = marts.dim_station(hub, sat, V.link_station_region(s, LOAD), V.hub_region(staging.stg_system_regions(
        feed_rows(spark, [("20240101T000000Z", "system_regions", regions([("12", "N")]), None)]).select("doc")), LOAD))
    rows = dim.collect()
    assert len(rows) == 2 and {r["region_id"] for r in rows} == {None}
    trips = spark.createDataFrame(
        [("t1", "HB101", "HB101"), ("t2", None, "ZZ")], "trip_id string, start_station_id string, end_station_id string"
    ).selectExpr("*", "'classic' AS rideable_type", "timestamp_ntz'2024-01-01 00:00:00' AS started_at",
                 "timestamp_ntz'2024-01-01 00:10:00' AS ended_at", "CAST(NULL AS string) AS start_station_name",
                 "CAST(NULL AS string) AS end_station_name", "0D AS start_lat", "0D AS start_lng", "0D AS end_lat",
                 "0D AS end_lng", "'member' AS member_casual")
    fact = marts.fct_trips(V.sat_trip_informations(trips, LOAD), V.link_trip_start_station(trips, LOAD),
                           V.link_trip_end_station(trips, LOAD), dim).collect()
    assert len(fact) == 5
    t2 = [r for r in fact if r["h_start_station_hashkey"] is None]
    assert len(t2) == 1 and t2[0]["h_end_station_hashkey"] is not None and t2[0]["end_station_id"] is None
    assert all(r["duration_minutes"] == 10.0 for r in fact)


def test_per_key_option_across_loads(spark):
    prepare(spark)
    target = None
    for i, name in enumerate(["A", "B", "A"]):
        s = stg(spark, [station("1", "HB101", name=name)])
        rows = V.sat_station_information(s, LOAD + dt.timedelta(days=i), target=target)
        per_key = OV.satellite(s, "short_name", "h_station_hashkey", V.SAT_STATION_ATTRIBUTES, "stg_station_information",
                              LOAD + dt.timedelta(days=i), target=target if i == 0 else per_key_table, detect="per_key")
        per_key_table = per_key if i == 0 else per_key_table.unionByName(per_key)
        target = rows if target is None else target.unionByName(rows)
    assert target.count() == 2
    assert [r["name"] for r in per_key_table.orderBy("load_dts").collect()] == ["A", "B", "A"]
    again = OV.satellite(stg(spark, [station("1", "HB101", name="A")]), "short_name", "h_station_hashkey",
                        V.SAT_STATION_ATTRIBUTES, "x", LOAD + dt.timedelta(days=5), target=per_key_table, detect="per_key")
    assert again.count() == 0


def test_round_trip_with_current_only_dimension(spark):
    prepare(spark)
    first = stg(spark, [station("1", "HB101", region_id="12")])
    second = stg(spark, [station("1", "HB101", name="Renamed", region_id="15")])
    hub = V.hub_station(first, LOAD)
    sat = V.sat_station_information(first, LOAD).unionByName(
        V.sat_station_information(second, LOAD + dt.timedelta(days=1), target=V.sat_station_information(first, LOAD)))
    links = V.link_station_region(first, LOAD).unionByName(V.link_station_region(second, LOAD + dt.timedelta(days=1)))
    hub_r = spark.createDataFrame([("x", "12")], "h_region_hashkey string, bk_region_id string")
    trips = spark.createDataFrame([("t1", "HB101", "HB101")], "trip_id string, start_station_id string, end_station_id string")
    trips = trips.selectExpr("*", "'classic' AS rideable_type", "timestamp_ntz'2024-01-01 00:00:00' AS started_at",
                             "timestamp_ntz'2024-01-01 00:10:00' AS ended_at", "CAST(NULL AS string) AS start_station_name",
                             "CAST(NULL AS string) AS end_station_name", "0D AS start_lat", "0D AS start_lng",
                             "0D AS end_lat", "0D AS end_lng", "'member' AS member_casual")
    sat_t, ls, le = (V.sat_trip_informations(trips, LOAD), V.link_trip_start_station(trips, LOAD),
                     V.link_trip_end_station(trips, LOAD))
    assert ls.first()["l_trip_start_station_hashkey"] == le.first()["l_trip_end_station_hashkey"]
    many = marts.fct_trips(sat_t, ls, le, marts.dim_station(hub, sat, links, hub_r))
    assert many.count() == 16
    one = marts.fct_trips(sat_t, ls, le, marts.dim_station(hub, sat, links, hub_r, current_only=True)).collect()
    assert len(one) == 1 and one[0]["start_station_name_clean"] == "Renamed"


def test_link_dedupe_and_snapshot_reload_guard(spark):
    from velovault.functions.parsing import snapshot_label
    from velovault.operators.snapshots import latest_snapshot_log, not_yet_loaded
    from velovault.plans.trips import RAW_TRIPS, ensure_raw_tables
    from velovault.session import new_work_dir
    from velovault.sinks.tables import Warehouse

    prepare(spark)
    s = stg(spark, [station("1", "A", region_id="7"), station("2", "A", region_id="7")])
    assert V.link_station_region(s, LOAD).count() == 2
    assert OV.link(s, "short_name", "region_id", "a", "b", "l", "x", LOAD, dedupe=True).count() == 1
    files = feed_rows(spark, [("20240101T000000Z", "station_information", info([station("1", "A")]), None)])
    log, _ = latest_snapshot_log(files, LOAD)
    assert not_yet_loaded(log, None).count() == 1 and not_yet_loaded(log, log).count() == 0
    store = Warehouse(spark, new_work_dir(spark, "raw-tables"))
    ensure_raw_tables(store)
    ensure_raw_tables(store)
    assert store.read(RAW_TRIPS).count() == 0 and "duration_seconds" in store.read(RAW_TRIPS).columns
    label = spark.createDataFrame([(dt.datetime(2024, 1, 4, 21, 0, 0),)], "t timestamp").select(snapshot_label("t")).first()[0]
    assert label == "20240104T210000Z"


def test_reloading_a_batch_adds_nothing(spark):
    from velovault.plans import warehouse
    from velovault.session import new_work_dir
    from velovault.sinks.tables import Warehouse

    prepare(spark)
    files = feed_rows(spark, [
        ("20240101T000000Z", "station_information", info([station("1", "HB1"), station("2", "HB2", region_id="9")]), None),
        ("20240101T000000Z", "system_regions", regions([("12", "North")]), None),
        ("20240101T000000Z", "station_status", {"data": {"stations": [{"station_id": "1"}]}}, None),
    ])
    log, _ = all_snapshot_log(files)
    trips = spark.createDataFrame([], "trip_id string, rideable_type string, started_at timestamp, ended_at timestamp, "
                                      "start_station_name string, start_station_id string, end_station_name string, "
                                      "end_station_id string, start_lat double, start_lng double, end_lat double, "
                                      "end_lng double, member_casual string")
    staged = warehouse.staging_models(trips, log)
    store = Warehouse(spark, new_work_dir(spark, "reload-test"))
    first = warehouse.load_vault(store, staged, LOAD)
    assert first["hub_station"] == 2 and first["link_station_region"] == 2 and first["hub_region"] == 1
    assert all(v == 0 for v in warehouse.pending_rows(store, staged, LOAD).values())
    assert all(v == 0 for v in warehouse.load_vault(store, staged, LOAD).values())


def test_rental_methods_of_many_snapshots_stay_out_of_shuffles(spark):
    prepare(spark)
    files = feed_rows(spark, [
        (f"2024010{day}T000000Z", "station_information", info([
            station("1", "A", name=name), station("2", "", rental_methods=["KEY", None]), station("3", "", rental_methods=None),
            station("4", "B", lat=None, rental_methods=[]), station("5", None)]), None)
        for day, name in ((1, "Old"), (2, "New"), (3, "New"))
    ])
    docs = staging.feed_docs(all_snapshot_log(files)[0], "station_information")
    rows, elements = staging.stg_station_information(docs), staging.station_elements(docs)
    # Elements hold their own methods only; the satellite gets the same rows from them as from staged rows.
    assert max(len(r[staging.OWN_METHODS] or []) for r in elements.collect()) == 2
    known = V.sat_station_information(rows, LOAD).where("name = 'Old'")
    for target in (None, known):
        expected = V.sat_station_information(rows, LOAD, target=target)
        got = V.sat_station_information(elements, LOAD, target=target)
        assert got.schema.simpleString() == expected.schema.simpleString()
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert expected.count() == 11
