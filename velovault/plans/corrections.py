"""Corrections of what is already loaded: withdrawn trip files and station snapshots that land late.

Both touch only what the correction can change. Trips keep every file's delivery by
start day, from which the trips of a withdrawn file are put together anew. The station
history keeps the elements of all snapshots by poll day; a late one rewrites the
history from its own day on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velovault.functions.hashing import hash_key
from velovault.operators.normalize import RAW_TRIP_COLUMNS
from velovault.operators.vault import changed_rows
from velovault.plans import history, staging, trips
from velovault.plans import vault as models
from velovault.plans.concurrency import run_all
from velovault.sinks.tables import Warehouse

DELIVERIES = "trip_deliveries"
TRIP_MODELS = ("hub_trip", "link_trip_start_station", "link_trip_end_station", "sat_trip_informations")

ELEMENTS = "station_elements"
HISTORY = "station_history"
HISTORY_LOG = "station_history_log"
HISTORY_DOCUMENTS = "station_history_documents"


# --- trip files


def load_deliveries(store: Warehouse, rows: DataFrame, load_dts: dt.datetime) -> None:
    """Load normalised trip rows into the raw trips and the trip tables of the vault.

    Each file's version of a trip is kept, so that the file can be withdrawn. Files that
    are loaded already add nothing.
    """
    known = store.read(DELIVERIES)
    if known is not None:
        rows = rows.join(known.select("source_file").distinct(), "source_file", "left_anti")
    other = [c for c in RAW_TRIP_COLUMNS if c not in ("trip_id", "source_file")]
    dealt = trips.dealt_by_day(rows.select(*RAW_TRIP_COLUMNS, F.to_date("started_at").alias(trips.START_DATE)))
    trip = [trips.START_DATE, trips.PIECE, "trip_id"]
    versions = dealt.groupBy(*trip, "source_file").agg(F.min(F.struct(*other)).alias("v")).select(*trip, "v.*", "source_file")
    versions = versions.withColumn("files", F.count("*").over(Window.partitionBy(*trip))).drop(trips.PIECE)
    with store.run():
        deliveries = store.append(DELIVERIES, versions, by=trips.START_DATE, dealt=True)
        if known is None:
            # Nearly all trips come in one file; only the others have to be put together.
            several = trips.stored_trips(deliveries.where("files > 1"))
            whole = trips.as_stored(deliveries.where("files = 1")).unionByName(several)
        else:
            whole = trips.stored_trips(deliveries)
        raw = store.overwrite(trips.RAW_TRIPS, whole, by=trips.START_DATE, dealt=True)
        staged = _staged(raw)
        run_all({m: (lambda m=m: store.append(m, _model(m, staged, load_dts, store.read(m)), trips.START_DATE, True)) for m in TRIP_MODELS})


def _staged(stored: DataFrame) -> DataFrame:
    return staging.stg_trips(stored, cutoff=None).withColumn(trips.START_DATE, F.to_date("started_at"))


def _model(name: str, staged: DataFrame, load_dts: dt.datetime = models.DEFAULT_LOAD_DTS, target: DataFrame | None = None) -> DataFrame:
    """Rows of a trip table of the vault with their start day, by which the table is parted."""
    unique = {"unique": True} if name == "hub_trip" else {}
    return getattr(models, name)(staged, load_dts, target, keep=(trips.START_DATE,), **unique)


def withdraw_file(store: Warehouse, file: str) -> DataFrame:
    """Make the trip tables what they would be without ``file``; rows removed, changed and left per table.

    Trips that other files deliver too stay, as these files give them. Rows keep their
    ``load_dts``. Only the start days of the file's trips are rewritten.
    An unknown file changes nothing.
    """
    deliveries = store.read(DELIVERIES)
    own = deliveries.where(F.col("source_file") == file)
    days = trips.start_days(own)
    tables = (trips.RAW_TRIPS, *TRIP_MODELS)
    schema = "model string, rows_removed bigint, rows_changed bigint, rows_left bigint"
    if not days:
        return store.spark.createDataFrame([(t, 0, 0, store.read(t).count()) for t in tables], schema)
    day = F.col(trips.START_DATE)
    there = day.isin([d for d in days if d is not None])
    there = there | day.isNull() if None in days else there
    left = deliveries.where(there & (F.col("source_file") != file))
    touched = own.select("trip_id").distinct()
    key = "h_trip_hashkey"

    with store.run():
        rest = store.replace_parts(DELIVERIES, left, days)
        # What the touched trips are now, and what they were.
        now = store.overwrite("withdrawal_trips", trips.stored_trips(rest.where(there).join(touched, "trip_id", "left_semi")))
        before = {t: store.read(t) for t in tables}
        # Tables that other loads began aren't parted by day.
        parted = {t: trips.START_DATE in before[t].columns for t in tables}
        near = {t: before[t].where(there) if parted[t] else before[t] for t in tables}
        raw = near[trips.RAW_TRIPS]
        kept = raw.join(touched, "trip_id", "left_anti")
        # An id never changes, and links hold nothing but ids: only the satellite's values can differ.
        staged = _staged(now)
        hashed = touched.select(hash_key("trip_id").alias(key))
        current = {
            trips.RAW_TRIPS: (now, raw.join(touched, "trip_id", "left_semi"), "trip_id"),
            **{m: (_model(m, staged), near[m].join(hashed, key, "left_semi"), key) for m in TRIP_MODELS},
        }

        def counts(name):
            new, old, by = current[name]
            columns = [c for c in old.columns if c not in (by, "load_dts", "first_file")]
            pairs = old.select(by, F.struct(*columns).alias("old")).join(
                new.select(by, F.struct(*columns).alias("new")), by, "left")
            removed, changed = pairs.agg(
                F.count_if(F.col("new").isNull()), F.count_if(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")))
            ).first()
            return removed, changed

        found = run_all({t: (lambda t=t: counts(t)) for t in tables})

        def rewrite(name):
            if name == trips.RAW_TRIPS:
                return store.replace_parts(name, kept.unionByName(now), days).count()
            if not any(found[name]):
                return before[name].count()
            new, old, _ = current[name]
            again = new.drop("load_dts").join(old.select(key, "load_dts"), key)
            rows = near[name].join(hashed, key, "left_anti").unionByName(again.select(*before[name].columns))
            return (store.replace_parts(name, rows, days) if parted[name] else store.overwrite(name, rows)).count()

        totals = run_all({t: (lambda t=t: rewrite(t)) for t in tables})
    return store.spark.createDataFrame([(t, *found[t], totals[t]) for t in tables], schema)


# --- station history


def load_landing_day(store: Warehouse, docs: DataFrame, day: dt.date) -> None:
    """Load the station information documents that landed on ``day`` into the station history.

    ``docs`` has ``snapshot``, ``ts`` and ``doc``. Afterwards the history is what one
    load of all documents so far would give. Documents that are loaded already are left out.
    """
    known = store.read(HISTORY_DOCUMENTS)
    if known is not None:
        docs = docs.join(known, "snapshot", "left_anti")
    newest = None if known is None else known.agg(F.max("snapshot")).first()[0]
    late = F.lit(False) if newest is None else F.col("snapshot") < newest
    documents, late_documents, first = docs.agg(F.count("*"), F.count_if(late), F.min("snapshot")).first()
    if not documents:
        return
    poll_day = F.substring("snapshot", 1, 8).alias("poll_day")
    elements = history.station_versions_source(docs).select("*", poll_day)
    from_day = first[:8]
    with store.run():
        store.append(HISTORY_DOCUMENTS, docs.select("snapshot"))
        later = store.append(ELEMENTS, elements, by="poll_day").where(F.col("poll_day") >= from_day)
        stored = store.read(HISTORY)
        if stored is None:
            stored = later.limit(0)
        earlier, replaced = stored.where(F.col("poll_day") < from_day), stored.where(F.col("poll_day") >= from_day)
        # An element without a version of its own equals its key's last version.
        columns = later.columns
        last = earlier.groupBy("h_station_hashkey").agg(F.max_by(F.struct(*columns), F.struct("snapshot", "pos")).alias("v")).select("v.*")
        rows = last.withColumn("seed", F.lit(True)).unionByName(later.withColumn("seed", F.lit(False)))
        versions = changed_rows(rows, "h_station_hashkey", ["snapshot", "pos"], ["hash_diff"]).where(~F.col("seed")).drop("seed")
        days = [r[0] for r in later.select("poll_day").distinct().collect()]
        # Days of which late documents made every version needless have to go too.
        days = sorted({*days, *[r[0] for r in replaced.select("poll_day").distinct().collect()]})
        exists = store.exists(HISTORY)
        written = store.replace_parts(HISTORY, versions, days) if exists else store.append(HISTORY, versions, by="poll_day")
        new, old = as_satellite(written.where(F.col("poll_day") >= from_day)), as_satellite(replaced)
        added, removed = new.exceptAll(old).count(), old.exceptAll(new).count()
        row = (day, documents, late_documents, added, removed)
        store.append(HISTORY_LOG, store.spark.createDataFrame(
            [row], "day date, documents bigint, late_documents bigint, versions_added bigint, versions_removed bigint"))


def as_satellite(versions: DataFrame) -> DataFrame:
    """Stored versions with the columns of the station satellite."""
    audited = versions.withColumn("load_dts", F.col("ts")).withColumn("record_source", F.lit("stg_station_information"))
    return audited.select(*history.SAT_STATION_HISTORY_COLUMNS)
