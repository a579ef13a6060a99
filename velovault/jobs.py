"""Job entry points: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the landing tables (see
``velovault.sources.landing``). Load jobs add to the tables of ``warehouse_dir``
what these lack. Without it, and in all other jobs that write tables, a new folder
under the cluster's shared checkpoint folder takes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velovault.functions.parsing import snapshot_name_to_instant
from velovault.operators.snapshots import all_snapshot_log, describe_files, feed_of, latest_snapshot_log, snapshot_of
from velovault.plans import availability, corrections, demand, feeds, history, lineage, marts, operations, reports, scheduled, staging, trip_folder, trips, warehouse, weather
from velovault.plans import vault as vault_models
from velovault.plans import snapshot_loads
from velovault.plans.quality import record_failures, write_run_status
from velovault.plans.quality import run_quality_checks as quality_checks
from velovault.session import checkpoint_root, new_work_dir, prepare
from velovault.sinks import files as sinks_csv
from velovault.sinks.tables import Warehouse
from velovault.sources import landing

LOAD_DTS = vault_models.DEFAULT_LOAD_DTS


def _store(spark: SparkSession, label: str, warehouse_dir: str | None = None) -> Warehouse:
    """The given warehouse, or a new one."""
    return Warehouse(spark, warehouse_dir or new_work_dir(spark, label))


# --- raw trips -------------------------------------------------------------


def trip_rows(spark: SparkSession, tables_dir: str, keep_raw: bool = False) -> DataFrame:
    """Normalised rows of both trip layouts (one per input row)."""
    return trips.normalise_trip_rows(landing.trip_tables(spark, tables_dir), keep_raw=keep_raw)


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table as a plan (one row per trip_id), without writing it."""
    return trips.reduce_trips(trip_rows(spark, tables_dir))


def trip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip with only the fields its id is made of."""
    return trips.distinct_trips(trip_rows(spark, tables_dir))


def normalise_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both CSV layouts as typed trip rows with their content-derived trip_id, repeats kept."""
    prepare(spark)
    return trip_rows(spark, tables_dir).select(*trips.RAW_TRIP_COLUMNS)


def load_raw_trips(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Normalise both layouts, upsert into a fresh raw trip table, record rows read per file."""
    prepare(spark)
    store = _store(spark, "raw-trips", warehouse_dir)
    rows = trip_rows(spark, tables_dir)
    store.overwrite("trip_load_counts", trips.trip_load_counts(rows))
    return trips.merge_into_store(store, rows)


def load_trip_folder(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every trip CSV file of a landing folder into the warehouse's raw trip table; rows per file."""
    prepare(spark)
    return trip_folder.load_trip_folder(_store(spark, "trip-folder", warehouse_dir), folder)


def trip_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read from each source file, counting repeated rows each time."""
    prepare(spark)
    return trips.trip_load_counts(trip_rows(spark, tables_dir))


def stg_trips(spark: SparkSession, tables_dir: str, cutoff: dt.date | None = staging.DEFAULT_TRIP_CUTOFF) -> DataFrame:
    """Raw trips staged: zone dropped, starts before the cutoff date, load-only columns dropped."""
    prepare(spark)
    return staging.stg_trips(raw_trips(spark, tables_dir), cutoff)


# --- feed snapshots ----------------------------------------------------------


def _files(spark, tables_dir):
    return landing.feed_files(spark, tables_dir)


def latest_log(spark: SparkSession, tables_dir: str, now=LOAD_DTS) -> DataFrame:
    """The newest poll directory's logged documents with their snapshot time."""
    log, _ = latest_snapshot_log(_files(spark, tables_dir), now)
    return log


def full_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed logged document with its snapshot time."""
    log, _ = all_snapshot_log(_files(spark, tables_dir))
    return log


def load_latest_snapshots(spark: SparkSession, tables_dir: str, now=LOAD_DTS) -> DataFrame:
    """Append the newest directory's documents to one raw log per feed; report unparsable ones."""
    prepare(spark)
    store = _store(spark, "latest-snapshots")
    log, rejected = latest_snapshot_log(_files(spark, tables_dir), now)
    return snapshot_loads.append_latest(store, log, rejected)


def load_all_snapshots(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every parsed document once into the raw snapshot log; quarantine the rest."""
    prepare(spark)
    store = _store(spark, "all-snapshots", warehouse_dir)
    log, quarantine = all_snapshot_log(_files(spark, tables_dir))
    return snapshot_loads.append_all(store, log, quarantine)


def load_feed_folder(spark: SparkSession, folder: str, warehouse_dir: str | None = None, now=dt.datetime(2024, 2, 5)) -> DataFrame:
    """Load the newest polled directory of a landing folder into the raw feed logs; what was loaded."""
    prepare(spark)
    return snapshot_loads.load_feed_folder(_store(spark, "feed-folder", warehouse_dir), folder, now)


def snapshot_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot time of every landed document and where it came from."""
    prepare(spark)
    return describe_files(_files(spark, tables_dir)).select(
        "path", "snapshot", "feed", "poll_time", "ts", "ts_source", "parses"
    )


# --- staging -------------------------------------------------------------------


def _staged(spark, tables_dir):
    return warehouse.staging_models(raw_trips(spark, tables_dir), latest_log(spark, tables_dir))


def stg_station_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station information of the newest directory, one typed row per listed station."""
    prepare(spark)
    return staging.stg_station_information(staging.feed_docs(latest_log(spark, tables_dir), "station_information"))


def stg_station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows of stations known to station information, with their short name."""
    prepare(spark)
    return _staged(spark, tables_dir)["stg_station_status"]


def stg_system_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions of the newest directory, one row per listed region."""
    prepare(spark)
    return staging.stg_system_regions(staging.feed_docs(latest_log(spark, tables_dir), "system_regions"))


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of each staging check; failing rows and the run status are written."""
    prepare(spark)
    store = _store(spark, "quality")
    staged = warehouse.persist_feed_staging(warehouse.staging_models(*_raw_layer(spark, tables_dir, store)))
    counts = store.overwrite("check_results", quality_checks(staged))
    record_failures(store, staged, counts)
    warehouse.unpersist_staging(staged)
    return counts


# --- vault first loads -------------------------------------------------------------


def _vault_job(spark, tables_dir, name, warehouse_dir=None, load_dts=LOAD_DTS, cutoff=staging.DEFAULT_TRIP_CUTOFF, **kwargs):
    """Add to vault table ``name`` what it lacks; return the whole table.

    All vault jobs take these arguments: the warehouse to load (a new one if none is
    given), the load time of new rows and the day before which trips count.
    """
    prepare(spark)
    store = _store(spark, name, warehouse_dir)
    staged = warehouse.staging_models(raw_trips(spark, tables_dir), latest_log(spark, tables_dir), cutoff)
    source = staged[vault_models.VAULT_SOURCES[name]]
    return store.append(name, getattr(vault_models, name)(source, load_dts=load_dts, target=store.read(name), **kwargs))


def hub_station(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the station hub: each raw short name with its hash key."""
    return _vault_job(spark, tables_dir, "hub_station", **load)


def hub_station_deduped(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Station hub with one row per hash key (smallest raw short name)."""
    return _vault_job(spark, tables_dir, "hub_station", dedupe=True, **load)


def hub_region(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the region hub."""
    return _vault_job(spark, tables_dir, "hub_region", **load)


def hub_trip(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the trip hub from staged trip ids."""
    return _vault_job(spark, tables_dir, "hub_trip", **load)


def link_station_region(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the station-to-region link, one row per staged station row."""
    return _vault_job(spark, tables_dir, "link_station_region", **load)


def link_trip_start_station(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the trip-to-start-station link."""
    return _vault_job(spark, tables_dir, "link_trip_start_station", **load)


def link_trip_end_station(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the trip-to-end-station link."""
    return _vault_job(spark, tables_dir, "link_trip_end_station", **load)


def sat_region_information(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the region name satellite."""
    return _vault_job(spark, tables_dir, "sat_region_information", **load)


def sat_station_information(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the station attribute satellite with its change hash."""
    return _vault_job(spark, tables_dir, "sat_station_information", **load)


def sat_trip_informations(spark: SparkSession, tables_dir: str, **load) -> DataFrame:
    """Load the trip attribute satellite (first version per trip)."""
    return _vault_job(spark, tables_dir, "sat_trip_informations", **load)


# --- marts ----------------------------------------------------------------------------


def _raw_layer(spark, tables_dir, store):
    """Write the raw trip table and the newest-directory snapshot log; return both."""
    return warehouse.write_raw_tables(store, trip_rows(spark, tables_dir), latest_log(spark, tables_dir))


# Vault models each mart reads.
REGION_MODELS = ("hub_region", "sat_region_information")
STATION_MODELS = ("hub_station", "sat_station_information", "link_station_region", "hub_region")


def _first_load(spark, tables_dir, label, models=vault_models.VAULT_MODELS):
    """Write the raw layer and the given vault tables as a first load (checks not enforced).

    The raw trip table is written only when a trip model is requested.
    """
    store = _store(spark, label)
    needs_trips = any(vault_models.VAULT_SOURCES[m] == "stg_trips" for m in models)
    if needs_trips:
        raw, log = _raw_layer(spark, tables_dir, store)
    else:
        raw, log = raw_trips(spark, tables_dir), store.overwrite("raw_snapshot_log", latest_log(spark, tables_dir))
    staged = warehouse.persist_feed_staging(warehouse.staging_models(raw, log))
    warehouse.load_vault(store, staged, LOAD_DTS, models=tuple(models))
    warehouse.unpersist_staging(staged)
    return store


def dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region dimension: each hub region with every name version."""
    prepare(spark)
    store = _first_load(spark, tables_dir, "dim-region", REGION_MODELS)
    return store.overwrite("dim_region", marts.dim_region(store.read("hub_region"), store.read("sat_region_information")))


def dim_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension from the hub, its satellite, its region link and the region hub."""
    prepare(spark)
    store = _first_load(spark, tables_dir, "dim-station", STATION_MODELS)
    return store.overwrite("dim_station", marts.dim_station(*[store.read(m) for m in STATION_MODELS]))


def fct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact (a view) over a first-load vault and a freshly built station dimension."""
    prepare(spark)
    store = _first_load(spark, tables_dir, "fct-trips")
    dim = store.overwrite("dim_station", marts.dim_station(*[store.read(m) for m in STATION_MODELS]))
    return marts.fct_trips(
        store.read("sat_trip_informations"), store.read("link_trip_start_station"),
        store.read("link_trip_end_station"), dim,
    )


def trips_by_station_rider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per start station and rider type, over the fact."""
    prepare(spark)
    return marts.trips_by_station_rider(fct_trips(spark, tables_dir))


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build with staging checks; one status row per model."""
    prepare(spark)
    store = _store(spark, "build")
    raw, log = _raw_layer(spark, tables_dir, store)
    result = warehouse.build(spark, store, raw, log, LOAD_DTS)
    return result.report(spark)




# --- history over every snapshot --------------------------------------------------------


def _log_feed(spark, tables_dir, feed):
    return staging.feed_docs(full_log(spark, tables_dir), feed)


def sat_station_history_per_key(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load station versions over every snapshot, recorded whenever a key's attributes change."""
    prepare(spark)
    versions = history.sat_station_history_per_key(_log_feed(spark, tables_dir, "station_information"))
    return _store(spark, "station-history", warehouse_dir).append_missing("sat_station_history_per_key", versions)


def sat_region_history_per_key(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load region name versions over every snapshot, per-key change detection."""
    prepare(spark)
    versions = history.sat_region_history_per_key(_log_feed(spark, tables_dir, "system_regions"))
    return _store(spark, "region-history", warehouse_dir).append_missing("sat_region_history_per_key", versions)


def _current(spark, tables_dir):
    return history.dim_station_current(
        _log_feed(spark, tables_dir, "station_information"), _log_feed(spark, tables_dir, "system_regions")
    )


def dim_station_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per station from the newest snapshot listing it."""
    prepare(spark)
    store = _store(spark, "dim-station-current")
    return store.overwrite("dim_station_current", _current(spark, tables_dir))


def dim_station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station versions with validity intervals."""
    prepare(spark)
    store = _store(spark, "dim-station-history")
    versions = history.sat_station_history_per_key(_log_feed(spark, tables_dir, "station_information"), keep_order=True)
    return store.overwrite("dim_station_history", history.dim_station_history(versions))


def fct_trips_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per staged trip with stations from the current dimension."""
    prepare(spark)
    store = _store(spark, "fct-trips-current")
    current = store.overwrite("dim_station_current", _current(spark, tables_dir))
    return history.fct_trips_current(staging.stg_trips(raw_trips(spark, tables_dir)), current)


def fct_trips_rider_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member and casual flags for each trip of the current fact."""
    return history.fct_trips_rider_flags(fct_trips_current(spark, tables_dir))


def fct_trips_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged trip with the station versions in force at its start and end."""
    prepare(spark)
    store = _store(spark, "fct-trips-pit")
    versions = history.sat_station_history_per_key(_log_feed(spark, tables_dir, "station_information"), keep_order=True)
    dim = store.overwrite("dim_station_history", history.dim_station_history(versions))
    return history.fct_trips_point_in_time(staging.stg_trips(raw_trips(spark, tables_dir)), dim)


def sat_station_status(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load availability versions per station key over every status snapshot."""
    prepare(spark)
    log = full_log(spark, tables_dir)
    versions = history.sat_station_status(staging.feed_docs(log, "station_status"), staging.feed_docs(log, "station_information"))
    return _store(spark, "station-status", warehouse_dir).append_missing("sat_station_status", versions)


# --- availability ---------------------------------------------------------------------------


def _timeline(spark, tables_dir):
    return availability.station_availability_timeline(_log_feed(spark, tables_dir, "station_status"))


def station_availability_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes, docks and fill ratio per station and status snapshot."""
    prepare(spark)
    return _timeline(spark, tables_dir).select(
        "snapshot", "poll_time", "station_id", "bikes", "ebikes", "docks", "is_renting", "fill_ratio"
    )


def station_empty_full_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each station spent empty or full per UTC day."""
    prepare(spark)
    return availability.station_empty_full_time(_timeline(spark, tables_dir))


def station_outage_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive polls in which a station was not renting."""
    prepare(spark)
    return availability.station_outage_episodes(_timeline(spark, tables_dir))


def station_detours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a rider must go when a station has no bike or no dock, per status snapshot."""
    prepare(spark)
    return availability.station_detours(_timeline(spark, tables_dir), _log_feed(spark, tables_dir, "station_information"))


def station_capacity_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bikes against published capacity per station and day."""
    prepare(spark)
    return availability.station_capacity_utilisation(
        _timeline(spark, tables_dir), _log_feed(spark, tables_dir, "station_information")
    )


def station_region_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time a station moved to another region."""
    prepare(spark)
    return availability.station_region_changes(_log_feed(spark, tables_dir, "station_information"))


def station_rental_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rental methods of each station per snapshot, one row per method."""
    prepare(spark)
    return availability.station_rental_methods(_log_feed(spark, tables_dir, "station_information"))


# --- trip reports -------------------------------------------------------------------------------


def _current_table(spark, tables_dir, label):
    """The current station dimension written once, so later joins read a small table."""
    return _store(spark, label).overwrite("dim_station_current", _current(spark, tables_dir))


def daily_trips_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per day and start region, split by rider type."""
    prepare(spark)
    return reports.daily_trips_by_region(trip_fields(spark, tables_dir), _current_table(spark, tables_dir, "regions-daily"))


def hourly_station_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour."""
    prepare(spark)
    return reports.hourly_station_flows(trip_fields(spark, tables_dir))


def origin_destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-to-station trip counts and mean duration."""
    prepare(spark)
    return reports.origin_destination_counts(trip_fields(spark, tables_dir))


def top_routes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest routes of each day."""
    prepare(spark)
    return reports.top_routes_per_day(trip_fields(spark, tables_dir))


def duration_percentiles_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile trip minutes per start station."""
    prepare(spark)
    return reports.duration_percentiles_by_station(trip_fields(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per start station, within 1% of ranks."""
    prepare(spark)
    return reports.approx_duration_quantiles(trip_fields(spark, tables_dir))


def approx_distinct_routes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct routes per day from a sketch, with exact trip counts."""
    prepare(spark)
    return reports.approx_distinct_routes_per_day(trip_fields(spark, tables_dir))


def approx_busiest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated twenty busiest start stations in one cheap pass."""
    prepare(spark)
    return reports.busiest_stations(trip_fields(spark, tables_dir))


def rider_mix_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of member and casual riders for each hour of the day."""
    prepare(spark)
    return reports.rider_mix_by_hour(trip_fields(spark, tables_dir))


def trip_distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line distance and speed per bike type."""
    prepare(spark)
    return reports.trip_distance_stats(raw_trips(spark, tables_dir))


def orphan_trip_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip station ids that no station information document published."""
    prepare(spark)
    known = history.station_versions_source(_log_feed(spark, tables_dir, "station_information"))
    return reports.orphan_trip_stations(trip_fields(spark, tables_dir), known)


def trip_duration_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that took far longer or shorter than is usual on their route."""
    prepare(spark)
    return operations.trip_duration_outliers(raw_trips(spark, tables_dir))


def fleet_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most bikes on the road at once and minutes ridden, per hour."""
    prepare(spark)
    return operations.fleet_in_use(trip_fields(spark, tables_dir))


def bike_relocations(spark: SparkSession, tables_dir: str, min_km: float = 0.1) -> DataFrame:
    """Where numbered bikes were moved without a rider, from one ride to the next."""
    prepare(spark)
    legacy = landing.read_table(spark, tables_dir, landing.TRIP_LEGACY)
    return operations.bike_relocations(trips.reduce_trips(trips.normalise_trip_rows([legacy])), min_km)


def station_rebalancing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net outflow per station and hour against the bikes last reported there."""
    prepare(spark)
    return operations.station_rebalancing_gaps(
        reports.hourly_station_flows(trip_fields(spark, tables_dir)),
        _log_feed(spark, tables_dir, "station_status"),
        _log_feed(spark, tables_dir, "station_information"),
    )


def station_service_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each station was listed in station information, and when it was gone."""
    prepare(spark)
    return operations.station_service_periods(_log_feed(spark, tables_dir, "station_information"))


def station_lost_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures each station lost while it had no bikes, by hour of day."""
    prepare(spark)
    return demand.station_lost_demand(
        trip_fields(spark, tables_dir),
        _log_feed(spark, tables_dir, "station_status"),
        _log_feed(spark, tables_dir, "station_information"),
    )


def forecast_station_demand(spark: SparkSession, tables_dir: str, start: dt.datetime = demand.FORECAST_START) -> DataFrame:
    """Expected departures per station and hour for the week from ``start`` on, next to the actual ones."""
    prepare(spark)
    return demand.forecast_station_demand(trip_fields(spark, tables_dir), start)


def station_usage_groups(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Stations in ``k`` groups by the times of day at which riders leave them."""
    prepare(spark)
    checkpoint_root(spark)
    return demand.station_usage_groups(trip_fields(spark, tables_dir), k)


def match_orphan_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published station nearest to each station id that only trips know."""
    prepare(spark)
    store = _store(spark, "orphan-stations")
    return reports.match_orphan_stations(
        store.overwrite("orphans", orphan_trip_stations(spark, tables_dir)),
        raw_trips(spark, tables_dir),
        _log_feed(spark, tables_dir, "station_information"),
    )


# --- feed files ---------------------------------------------------------------------------------


def latest_snapshot_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest poll directory and the feeds it holds."""
    prepare(spark)
    return feeds.latest_snapshot_dir(_files(spark, tables_dir))


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll directory: files, missing feeds, unparsable and late files."""
    prepare(spark)
    return feeds.snapshot_completeness(_files(spark, tables_dir))


def validate_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files that cannot be staged, with the reason; written to a quarantine table."""
    prepare(spark)
    store = _store(spark, "snapshot-quarantine")
    return store.overwrite("snapshot_quarantine", feeds.validate_snapshot_files(_files(spark, tables_dir)))


def feed_freshness(spark: SparkSession, tables_dir: str, now=None,
                   warn_after=dt.timedelta(hours=2), error_after=dt.timedelta(days=1)) -> DataFrame:
    """Freshness as of ``now`` (default: the newest landing time in the table)."""
    prepare(spark)
    files = _files(spark, tables_dir)
    if now is None:
        now = files.agg(F.max("landed_at")).first()[0]
    store = _store(spark, "freshness")
    result = store.overwrite("feed_freshness", feeds.feed_freshness(full_log(spark, tables_dir), now, warn_after, error_after))
    failed = result.where(F.col("status") == "error").limit(1).count() > 0
    write_run_status(store, "feed_freshness", "failed" if failed else "passed")
    return result


# --- weather -------------------------------------------------------------------------------------


def _city_weather(spark, tables_dir):
    return weather.city_weather(spark, landing.weather_stations(spark, tables_dir), landing.weather_daily(spark, tables_dir))


def weather_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City weather for 2024, written as a CSV folder with a header."""
    prepare(spark)
    out = new_work_dir(spark, "weather-extract")
    df = _city_weather(spark, tables_dir)
    sinks_csv.write_csv(df, out)
    return df


def nearest_weather_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bike station's nearest weather station and the distance to it."""
    prepare(spark)
    current = _current_table(spark, tables_dir, "nearest-weather")
    return weather.nearest_weather_station(current, landing.weather_stations(spark, tables_dir))


def upsert_weather_daily(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Keyed weather table holding the latest fetch of each station and day."""
    prepare(spark)
    store = _store(spark, "weather-daily", warehouse_dir)
    merged = weather.merge_latest(store.read("weather_daily"), landing.weather_daily(spark, tables_dir))
    return store.overwrite("weather_daily", merged)


def load_weather_raw(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Raw weather log: one JSON document per distinct observation, appended once."""
    prepare(spark)
    store = _store(spark, "weather-raw", warehouse_dir)
    docs = weather.weather_log_documents(landing.weather_daily(spark, tables_dir))
    return store.append_missing("weather_raw", docs)


def trips_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trip counts next to the city's daily weather."""
    prepare(spark)
    return weather.trips_with_weather(trip_fields(spark, tables_dir), _city_weather(spark, tables_dir))


def daily_demand_weather_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares model of daily trips on temperature, precipitation and wind."""
    prepare(spark)
    return weather.demand_weather_model(spark, trips_with_weather(spark, tables_dir))


# --- trip file checks and load-order upserts ------------------------------------------------


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips delivered more than once and whether the copies disagree."""
    prepare(spark)
    return trips.duplicate_trip_report(trip_rows(spark, tables_dir))


def validate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows whose values could not be read or contradict each other; written to quarantine."""
    prepare(spark)
    store = _store(spark, "trip-quarantine")
    return store.overwrite("trip_quarantine", trips.validate_trip_rows(trip_rows(spark, tables_dir, keep_raw=True)))


def upsert_trip_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the re-export file first, then every other current-layout file."""
    prepare(spark)
    current = landing.read_table(spark, tables_dir, landing.TRIP_CURRENT)
    is_reexport = F.col("source_file").contains("reexport")
    first = trips.normalise_trip_rows([current.where(is_reexport)])
    later = trips.normalise_trip_rows([current.where(~is_reexport)])
    return trips.upsert_in_load_order(_store(spark, "trip-batches"), [first, later])


def withdraw_trip_file(spark: SparkSession, tables_dir: str, file: str = "202401-rides-p000-1.csv",
                       warehouse_dir: str | None = None) -> DataFrame:
    """Load all trip files, then take ``file`` back out of the raw trips and the vault; what changed per table."""
    prepare(spark)
    store = _store(spark, "withdrawal", warehouse_dir)
    corrections.load_deliveries(store, trip_rows(spark, tables_dir), LOAD_DTS)
    return corrections.withdraw_file(store, file)


def correct_station_history(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load station information day by day as it landed, putting late snapshots in their place; one row per day."""
    prepare(spark)
    store = _store(spark, "corrected-history", warehouse_dir)
    docs = describe_files(_files(spark, tables_dir)).where(F.col("parses") & (F.col("feed") == "station_information"))
    docs = _store(spark, "corrected-history-docs").overwrite(
        "documents", docs.select("snapshot", "ts", "doc", F.to_date("landed_at").alias("day")), by="day")
    for (day,) in docs.select("day").distinct().orderBy("day").collect():
        corrections.load_landing_day(store, docs.where(F.col("day") == F.lit(day)).drop("day"), day)
    return store.read(corrections.HISTORY_LOG)


# --- incremental vault and lineage checks ---------------------------------------------------------


def reload_warehouse_incremental(spark: SparkSession, tables_dir: str, split_snapshot: str = "20240116",
                                 first_files_suffix: str = "-1.csv") -> DataFrame:
    """Vault from an earlier batch, then a later one; rows each model gained.

    The earlier batch holds trip files ending in ``first_files_suffix`` and
    poll directories before ``split_snapshot``; the later batch holds all.
    Loading the later batch again must add nothing, which is checked.
    """
    prepare(spark)
    store = _store(spark, "reload")
    early_store, late_store = _store(spark, "reload-raw-early"), _store(spark, "reload-raw-late")
    frames = landing.trip_tables(spark, tables_dir)
    files = _files(spark, tables_dir)
    early_rows = trips.normalise_trip_rows([f.where(F.col("source_file").endswith(first_files_suffix)) for f in frames])
    early_log, _ = all_snapshot_log(files.where(snapshot_of("path") < F.lit(split_snapshot)))
    late_log, _ = all_snapshot_log(files)
    early = warehouse.write_raw_tables(early_store, early_rows, early_log)
    late = warehouse.write_raw_tables(late_store, trips.normalise_trip_rows(frames), late_log)
    staged = warehouse.persist_feed_staging(warehouse.vault_sources(*early))
    warehouse.load_vault(store, staged, LOAD_DTS)
    warehouse.unpersist_staging(staged)
    staged = warehouse.persist_feed_staging(warehouse.vault_sources(*late))
    added = warehouse.load_vault(store, staged, LOAD_DTS)
    again = warehouse.pending_rows(store, staged, LOAD_DTS)
    warehouse.unpersist_staging(staged)
    if any(again.values()):
        raise AssertionError(f"reloading the same batch added rows: {again}")
    return spark.createDataFrame(
        [(m, int(added[m])) for m in vault_models.VAULT_MODELS], "model string, rows_added bigint"
    )


#: Load times of the scheduled runs, a week apart.
RUN_TIMES = tuple(dt.datetime(2024, 1, 8) + dt.timedelta(weeks=w) for w in range(5))


def scheduled_warehouse_runs(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                             load_times: tuple[dt.datetime, ...] = RUN_TIMES) -> DataFrame:
    """Bring a warehouse up to date at each load time; what every run added to each table.

    A run sees the documents polled before its load time and the trips that started
    before that day. It goes on from what earlier runs left in ``warehouse_dir``.
    """
    prepare(spark)
    store = _store(spark, "scheduled", warehouse_dir)
    raw_store = _store(spark, "scheduled-raw")
    raw = trips.initial_load(raw_store, trip_rows(spark, tables_dir))
    version = " ".join(raw_store.folders(trips.RAW_TRIPS))
    docs = full_log(spark, tables_dir)
    for load_time in load_times:
        scheduled.load_run(store, raw, docs, load_time, load_time.date(), version)
    return scheduled.run_log(store)


def publish_scheduled_runs(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                           load_times: tuple[dt.datetime, ...] = RUN_TIMES) -> DataFrame:
    """Scheduled runs that also check their staged data and publish the star schema; rows and failures per model."""
    prepare(spark)
    store = _store(spark, "published", warehouse_dir)
    raw_store = _store(spark, "published-raw")
    raw = trips.initial_load(raw_store, trip_rows(spark, tables_dir))
    version = " ".join(raw_store.folders(trips.RAW_TRIPS))
    docs = _store(spark, "published-docs").overwrite("documents", full_log(spark, tables_dir))
    files = _files(spark, tables_dir)
    for load_time in load_times:
        scheduled.load_run(store, raw, docs, load_time, load_time.date(), version)
        polled = files.where(snapshot_name_to_instant(snapshot_of("path")) < F.lit(load_time).cast("timestamp"))
        newest, _ = latest_snapshot_log(polled, load_time)
        scheduled.publish_run(store, raw, docs, newest, load_time, cutoff=load_time.date())
    return store.read(scheduled.PUBLICATIONS)


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows whose parent hash key is missing from its hub (first-load vault)."""
    prepare(spark)
    return lineage.orphan_links(_first_load(spark, tables_dir, "orphan-links"))


def land_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every feed document under snapshot/feed folders and verify the round trip."""
    prepare(spark)
    out = new_work_dir(spark, "landed-feeds")
    docs = _files(spark, tables_dir).select(snapshot_of("path").alias("snapshot"), feed_of("path").alias("feed"), "doc")
    sinks_csv.land_documents(docs, out)
    back = sinks_csv.read_landed_documents(spark, out)
    if back.exceptAll(docs).limit(1).count() or docs.exceptAll(back).limit(1).count():
        raise AssertionError("landed documents differ from the input")
    return back.select("snapshot", "feed", F.octet_length("doc").cast("bigint").alias("bytes"))
