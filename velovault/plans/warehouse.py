"""Assemble the warehouse: raw tables -> staging -> checks -> vault -> marts.

Materialisation follows the model kinds: staging models and the fact are
views (lazy DataFrames, recomputed on read); vault models are tables that
only ever gain rows (hub and link keys and satellite versions not yet
present); dimensions are rebuilt in full each run (a new table version).

``build`` runs the staging checks right after each staging model. A staging
model that fails a check still counts as built, but every model that depends
on it, directly or through others, is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from velovault.operators.drift import append_with_schema_sync, ignore_new_columns
from velovault.operators.quality import failing_counts
from velovault.plans.concurrency import run_all
from velovault.plans import marts, staging
from velovault.plans import trips as trip_plans
from velovault.plans import vault as vault_models
from velovault.plans.quality import STAGING_CHECKS
from velovault.sinks.tables import Warehouse

# Vault tables that follow added, removed or retyped batch columns; the others
# keep their columns and ignore new ones.
SYNC_ALL_COLUMNS = ("sat_station_information",)

STAGING_MODELS = ("stg_trips", "stg_station_information", "stg_station_status", "stg_system_regions")
MART_MODELS = ("dim_region", "dim_station", "fct_trips")
MODEL_ORDER = STAGING_MODELS + vault_models.VAULT_MODELS + MART_MODELS

# Direct upstream models of each model.
UPSTREAM = {
    "stg_trips": (),
    "stg_station_information": (),
    "stg_station_status": ("stg_station_information",),
    "stg_system_regions": (),
    **{m: (vault_models.VAULT_SOURCES[m],) for m in vault_models.VAULT_MODELS},
    "dim_region": ("hub_region", "sat_region_information"),
    "dim_station": ("hub_station", "sat_station_information", "link_station_region", "hub_region"),
    "fct_trips": ("sat_trip_informations", "link_trip_start_station", "link_trip_end_station", "dim_station"),
}


def staging_models(raw_trips: DataFrame, log: DataFrame, cutoff=staging.DEFAULT_TRIP_CUTOFF) -> dict[str, DataFrame]:
    """The four staging views over a raw trip table and a raw snapshot log."""
    info = staging.stg_station_information(staging.feed_docs(log, "station_information"))
    return {
        "stg_trips": staging.stg_trips(raw_trips, cutoff),
        "stg_station_information": info,
        "stg_station_status": staging.stg_station_status(staging.feed_docs(log, "station_status"), info),
        "stg_system_regions": staging.stg_system_regions(staging.feed_docs(log, "system_regions")),
    }


def vault_sources(raw_trips: DataFrame, log: DataFrame, cutoff=staging.DEFAULT_TRIP_CUTOFF) -> dict[str, DataFrame]:
    """What the vault models read of a raw trip table and a log of many snapshots.

    Station rows have their own rental methods only: with those of the whole log, which
    staged rows hold, they would grow with the square of the snapshots.
    """
    staged = staging_models(raw_trips, log, cutoff)
    staged["stg_station_information"] = staging.station_elements(staging.feed_docs(log, "station_information"))
    return {name: staged[name] for name in sorted(set(vault_models.VAULT_SOURCES.values()))}


def persist_feed_staging(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keep the parsed feed staging models for the several models that read them.

    Parsing documents is the costly part of feed staging, and station
    information feeds four models. The cache is recomputable from lineage if
    an executor is lost; call ``unpersist_staging`` when the build is done.
    """
    out = dict(staged)
    for name in ("stg_station_information", "stg_station_status", "stg_system_regions"):
        if name in staged:
            out[name] = staged[name].persist()
    return out


def unpersist_staging(staged: dict[str, DataFrame]) -> None:
    for df in staged.values():
        df.unpersist()


def load_vault(
    store: Warehouse, staged: dict[str, DataFrame], load_dts, models=vault_models.VAULT_MODELS
) -> dict[str, int]:
    """Append new rows to each vault table; returns rows added per model.

    Row counts come from the written Parquet footers, not from recomputing.
    """

    def load(name):
        target = store.read(name)
        rows = vault_models.build_vault_model(name, staged, load_dts=load_dts, target=target)
        if target is None:
            return store.overwrite(name, rows).count()
        before = target.count()
        if name in SYNC_ALL_COLUMNS:
            return append_with_schema_sync(store, name, rows).count() - before
        return store.append(name, ignore_new_columns(rows, target)).count() - before

    return run_all({name: (lambda n=name: load(n)) for name in models})


def pending_rows(store: Warehouse, staged: dict[str, DataFrame], load_dts, models=vault_models.VAULT_MODELS) -> dict[str, int]:
    """Rows each vault model would gain from ``staged``, computed without writing."""

    def count(name):
        target = store.read(name)
        return vault_models.build_vault_model(name, staged, load_dts=load_dts, target=target).count()

    return run_all({name: (lambda n=name: count(n)) for name in models})


def write_raw_tables(store: Warehouse, trip_rows: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the raw layer (keyed trip table and snapshot log); return both read back.

    Staging and every vault model then scan these tables instead of
    re-deriving them from the landed rows.
    """
    out = run_all(
        {
            "raw_trips": lambda: _load_and_compact_trips(store, trip_rows),
            "raw_snapshot_log": lambda: store.overwrite("raw_snapshot_log", log),
        }
    )
    return out["raw_trips"], out["raw_snapshot_log"]


def _load_and_compact_trips(store: Warehouse, trip_rows: DataFrame) -> DataFrame:
    """Merge the rows and return the stored raw trip table (one base version, empty log)."""
    trip_plans.merge_into_store(store, trip_rows)
    trip_plans.compact_raw_trips(store)
    return store.read(trip_plans.RAW_TRIPS).drop("first_file")


@dataclass
class BuildResult:
    models: dict[str, DataFrame] = field(default_factory=dict)
    status: dict[str, str] = field(default_factory=dict)
    rows: dict[str, int | None] = field(default_factory=dict)
    check_failures: DataFrame | None = None

    def report(self, spark: SparkSession) -> DataFrame:
        data = [(m, self.status[m], self.rows.get(m)) for m in MODEL_ORDER]
        return spark.createDataFrame(data, "model string, status string, rows bigint")


def build(
    spark: SparkSession,
    store: Warehouse,
    raw_trips: DataFrame,
    log: DataFrame,
    load_dts=vault_models.DEFAULT_LOAD_DTS,
    cutoff=staging.DEFAULT_TRIP_CUTOFF,
    enforce_checks: bool = True,
) -> BuildResult:
    """Run the full build in dependency order, checking staging as it goes."""
    result = BuildResult()
    staged = persist_feed_staging(staging_models(raw_trips, log, cutoff))
    failed_checks = set()
    check_rows = []

    def skipped(model):
        return any(result.status.get(u) == "skipped" or u in failed_checks for u in UPSTREAM[model])

    def stage(name):
        checks = [c for c in STAGING_CHECKS if c.model == name]
        counts = failing_counts(staged, checks).collect() if checks else []
        return staged[name].count(), counts

    # Staging models without staging parents are checked side by side, then
    # the models that depend on them.
    for wave in _waves(STAGING_MODELS):
        ready = []
        for name in wave:
            if enforce_checks and skipped(name):
                result.status[name] = "skipped"
                result.rows[name] = None
            else:
                ready.append(name)
        done = run_all({name: (lambda n=name: stage(n)) for name in ready})
        for name in ready:
            rows, counts = done[name]
            staged[name].createOrReplaceTempView(name)
            result.models[name] = staged[name]
            result.status[name] = "built"
            result.rows[name] = rows
            check_rows.extend(counts)
            if enforce_checks and any(r["failures"] > 0 for r in counts):
                failed_checks.add(name)

    to_load = []
    for name in vault_models.VAULT_MODELS:
        if enforce_checks and skipped(name):
            result.status[name] = "skipped"
            result.rows[name] = None
        else:
            to_load.append(name)
    loaded = load_vault(store, staged, load_dts, models=tuple(to_load))
    for name in to_load:
        result.models[name] = store.read(name)
        result.status[name] = "built"
        result.rows[name] = loaded[name]

    for name in MART_MODELS:
        if enforce_checks and skipped(name):
            result.status[name] = "skipped"
            result.rows[name] = None
            continue
        if name == "dim_region":
            df = store.overwrite("dim_region", marts.dim_region(store.read("hub_region"), store.read("sat_region_information")))
        elif name == "dim_station":
            df = store.overwrite(
                "dim_station",
                marts.dim_station(
                    store.read("hub_station"), store.read("sat_station_information"),
                    store.read("link_station_region"), store.read("hub_region"),
                ),
            )
        else:
            df = marts.fct_trips(
                store.read("sat_trip_informations"), store.read("link_trip_start_station"),
                store.read("link_trip_end_station"), store.read("dim_station"),
            )
        if name == "fct_trips":
            df.createOrReplaceTempView(name)
        result.models[name] = df
        result.status[name] = "built"
        result.rows[name] = df.count()

    unpersist_staging(staged)
    if check_rows:
        result.check_failures = spark.createDataFrame(
            [tuple(r) for r in check_rows], "model string, column_name string, check string, failures bigint"
        )
    return result


def _waves(models):
    """Group models into waves; each wave depends only on earlier waves."""
    placed, waves = set(), []
    remaining = list(models)
    while remaining:
        wave = [m for m in remaining if all(u in placed or u not in models for u in UPSTREAM[m])]
        waves.append(wave)
        placed.update(wave)
        remaining = [m for m in remaining if m not in wave]
    return waves
