"""Runs that bring one warehouse up to date, each adding only what is new.

A run reads the feed documents that no finished run has read, and the trips up to
its cutoff. Hubs and links gain the keys they lack, and satellites the versions that
follow the stored ones. Readers see all tables of a run at once, and nothing of one that
broke off; it can start again. ``loaded_documents`` lists what finished runs have read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.operators.quality import failing_counts
from velovault.plans import history, staging, warehouse
from velovault.plans import vault as models
from velovault.plans.concurrency import run_all
from velovault.plans.quality import STAGING_CHECKS
from velovault.sinks.tables import Warehouse

LOADED = "loaded_documents"
LOADED_TRIPS = "loaded_trips"
TRIP_MODELS = tuple(m for m, source in models.VAULT_SOURCES.items() if source == "stg_trips")
LOG = "run_log"
PUBLICATIONS = "publication_log"


def _satellite(elements: DataFrame, stored: DataFrame | None, key: str, attributes: list[str], source: str) -> DataFrame:
    """New versions with the order of their elements, from which the next run goes on."""
    return history.new_versions(elements, stored, key).select(
        key, *attributes, F.col("ts").alias("load_dts"), F.lit(source).alias("record_source"), "hash_diff", "snapshot", "pos"
    )


def trips_to_load(store: Warehouse, version: str | None, cutoff: dt.date | None) -> tuple[str | None, bool, dict]:
    """From which day on trips may be missing, whether all from there on are, and what to remember of this run.

    A trip's start is part of its id. So if runs have loaded all trips of this ``version`` before some
    day, only later ones can be new, and if nothing else has been loaded, none of these is known.
    """
    last = store.marked(LOADED_TRIPS) or {"version": None, "before": None, "upto": "", "tables": {m: [] for m in TRIP_MODELS}}
    since = last["before"] if version is not None and version == last["version"] else None
    # Tables that others have written since may hold trips of any day.
    upto = last["upto"] if last["tables"] == _newest_folders(store) else "unknown"
    if cutoff is None:
        return None, False, {"version": None, "before": None, "upto": "unknown"}
    day = cutoff.isoformat()
    return since, since is not None and since == upto, {"version": version, "before": max(since or "", day), "upto": max(upto, day)}


def _newest_folders(store: Warehouse) -> dict[str, list[str]]:
    return {m: store.folders(m)[-1:] for m in TRIP_MODELS}


def load_run(store: Warehouse, raw_trips: DataFrame, docs: DataFrame, load_time: dt.datetime, cutoff: dt.date | None,
             trips_version: str | None = None) -> DataFrame:
    """Load what ``store`` lacks of the trips before ``cutoff`` and the documents polled before ``load_time``.

    ``trips_version`` names the state of a stored raw trip table. Runs that get the same one
    again read only the trips that start after those of the last run.
    Returns the log of all runs: rows added and rows in total per run and table.
    """
    spark = store.spark
    docs = docs.where(F.col("poll_time") < F.lit(load_time).cast("timestamp"))
    loaded = store.read(LOADED)
    if loaded is not None:
        docs = docs.join(loaded, ["feed", "snapshot"], "left_anti")
    since, unknown, loaded_trips = trips_to_load(store, trips_version, cutoff)
    trips = staging.stg_trips(raw_trips if since is None else raw_trips.where(F.col("started_at") >= F.lit(since).cast("timestamp")), cutoff)
    # Several tables read the parsed elements.
    stations = history.station_versions_source(staging.feed_docs(docs, "station_information")).persist()
    regions = history.region_versions_source(staging.feed_docs(docs, "system_regions")).persist()

    new_rows = {
        "hub_station": lambda t: models.hub_station(stations, load_time, t, dedupe=True),
        "hub_region": lambda t: models.hub_region(regions, load_time, t, dedupe=True),
        "hub_trip": lambda t: models.hub_trip(trips, load_time, t, unique=trips_version is not None),
        "link_station_region": lambda t: models.link_station_region(stations, load_time, t, dedupe=True),
        "link_trip_start_station": lambda t: models.link_trip_start_station(trips, load_time, t),
        "link_trip_end_station": lambda t: models.link_trip_end_station(trips, load_time, t),
        "sat_region_information": lambda t: _satellite(
            regions, t, "h_region_hashkey", ["region_name"], "stg_system_regions"),
        "sat_station_information": lambda t: _satellite(
            stations, t, "h_station_hashkey", models.SAT_STATION_ATTRIBUTES, "stg_station_information"),
        "sat_trip_informations": lambda t: models.sat_trip_informations(trips, load_time, t),
    }

    def load(name):
        target = None if unknown and name in TRIP_MODELS else store.read(name)
        return store.append(name, new_rows[name](target)).count()

    with store.run():
        totals = run_all({name: (lambda n=name: load(n)) for name in models.VAULT_MODELS})
        log = store.read(LOG)
        before = {} if log is None else dict(log.groupBy("model").agg(F.sum("rows_added")).collect())
        rows = [(load_time, m, totals[m] - before.get(m, 0), totals[m]) for m in models.VAULT_MODELS]
        store.append(LOG, spark.createDataFrame(rows, "load_time timestamp, model string, rows_added bigint, rows_total bigint"))
        store.append(LOADED, docs.select("feed", "snapshot").distinct())
        store.mark(LOADED_TRIPS, {**loaded_trips, "tables": _newest_folders(store)})
    stations.unpersist()
    regions.unpersist()
    return run_log(store)


def run_log(store: Warehouse) -> DataFrame:
    """One row per load time and table; runs repeated for a load time count as one."""
    return store.read(LOG).groupBy("load_time", "model").agg(
        F.sum("rows_added").alias("rows_added"), F.max("rows_total").alias("rows_total")
    )


def publish_run(
    store: Warehouse, raw_trips: DataFrame, docs: DataFrame, newest: DataFrame, load_time: dt.datetime, cutoff: dt.date | None
) -> None:
    """Check what a run stages and replace both dimensions and the trip fact.

    ``newest`` are the documents that the run stages, ``docs`` all that it knows. The log
    gets a row for each staging model, with the failures of its checks, and for each
    table, with the rows that lack a name, a region or a station. Failed
    checks don't stop the publication. Readers get all new tables and the log at once.
    """
    staged = warehouse.persist_feed_staging(warehouse.staging_models(raw_trips, newest, cutoff))
    seen = docs.where(F.col("poll_time") < F.lit(load_time).cast("timestamp"))
    regions = staging.feed_docs(seen, "system_regions")
    place = F.struct("snapshot", "pos")
    region_names = history.region_versions_source(regions).groupBy("h_region_hashkey").agg(
        F.min("region_id").alias("region_id"), F.max_by("region_name", place).alias("region_name")
    )
    stations = history.dim_station_current(staging.feed_docs(seen, "station_information"), regions)
    with store.run():
        failures = failing_counts(staged, STAGING_CHECKS).groupBy("model").agg(F.sum("failures")).collect()
        failed = dict(map(tuple, failures))
        tables = run_all({
            "dim_region": lambda: store.overwrite("dim_region", region_names),
            "dim_station": lambda: store.overwrite("dim_station", stations),
        })
        tables["fct_trips"] = store.overwrite("fct_trips", history.fct_trips_current(staged["stg_trips"], tables["dim_station"]))
        lacking = {"dim_region": "region_name IS NULL", "dim_station": "region_id IS NULL",
                   "fct_trips": "start_station_id IS NULL OR end_station_id IS NULL"}
        counts = run_all({
            **{m: (lambda m=m: (staged[m].count(), failed[m])) for m in staged},
            **{m: (lambda m=m: tuple(tables[m].agg(F.count("*"), F.count_if(F.expr(lacking[m]))).first())) for m in tables},
        })
        rows = [(load_time, model, *counts[model]) for model in counts]
        new = store.spark.createDataFrame(rows, "load_time timestamp, model string, rows bigint, failures bigint")
        known = store.read(PUBLICATIONS)
        store.overwrite(PUBLICATIONS, new if known is None else known.where(F.col("load_time") != F.lit(load_time)).unionByName(new))
    warehouse.unpersist_staging(staged)
