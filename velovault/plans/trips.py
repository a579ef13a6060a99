"""Raw trip loading: normalise both CSV layouts and upsert on ``trip_id``.

The raw trip table stores one row per ``trip_id`` plus a ``first_file``
column (the smallest file seen for the trip), so a later merge can decide,
whatever the arrival order, which file's columns win: the smallest file
supplies the columns and the greatest file is ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.operators.normalize import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, normalise_trip_layouts
from velovault.operators.upsert import load_counts, merge_in_load_order, reduce_by_key
from velovault.sinks.tables import Warehouse

RAW_TRIPS = "raw_trips"


def normalise_trip_rows(frames: list[DataFrame], keep_raw: bool = False) -> DataFrame:
    """One typed row per input row of every layout, before deduplication."""
    return normalise_trip_layouts(frames, keep_raw=keep_raw)


def reduce_trips(rows: DataFrame) -> DataFrame:
    """One row per trip_id: columns from the smallest file, source_file the greatest."""
    return reduce_by_key(rows, key="trip_id", order_col="source_file", last_col="source_file")


#: What a trip's id is made of, and so the same in all its copies.
TRIP_FIELDS = ("started_at", "ended_at", "start_station_id", "end_station_id", "member_casual", "rideable_type")


def distinct_trips(rows: DataFrame) -> DataFrame:
    """One row per trip with the fields its id is made of: all that most reports need.

    Grouping by these fields keeps the other columns out of the shuffle. An id
    doesn't tell empty text from NULL; a trip delivered with both has empty text.
    """
    text = TRIP_FIELDS[2:]
    filled = [F.coalesce(c, F.lit("")).alias(f"__{c}") for c in text]
    grouped = rows.select("trip_id", *TRIP_FIELDS, *filled).groupBy("trip_id", *TRIP_FIELDS[:2], *[f"__{c}" for c in text])
    counted = grouped.agg(*[F.count(c).alias(c) for c in text])
    return counted.select("trip_id", *TRIP_FIELDS[:2], *[F.when(F.col(c) > 0, F.col(f"__{c}")).alias(c) for c in text])


# Partition column of the stored trip tables: the UTC day of started_at.
# started_at is part of the trip id, so all rows of a trip share a partition
# and a filter on started_at prunes the tables before the reduction.
START_DATE = "start_date"
TRIP_LOG = "raw_trips_log"


def as_stored(rows: DataFrame) -> DataFrame:
    """Normalised rows in the stored layout: first_file (the row's own file) and start_date."""
    return rows.select(*RAW_TRIP_COLUMNS, F.col("source_file").alias("first_file"),
                       F.to_date("started_at").alias(START_DATE))


def _reduce_stored(rows: DataFrame) -> DataFrame:
    """One stored row per trip_id from stored rows (base and log)."""
    reduced = reduce_by_key(rows, order_col="first_file", last_col="source_file", keep_first_file="first_file")
    return reduced.withColumn(START_DATE, F.to_date("started_at"))


def _base_and_log(store: Warehouse, table: str) -> DataFrame | None:
    parts = [df for df in (store.read(table), store.read(TRIP_LOG)) if df is not None]
    if not parts:
        return None
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows


#: Each start day's trips are dealt out in so many pieces, and written to as many files at most.
PIECES_A_DAY = 8
PIECE = "piece"


def dealt_by_day(rows: DataFrame) -> DataFrame:
    """Stored rows partitioned by start day and ``piece``, which follows from the trip id.

    One shuffle then serves both what is done per trip and the writing by day.
    """
    piece = F.pmod(F.hash("trip_id"), F.lit(PIECES_A_DAY)).alias(PIECE)
    return rows.select("*", piece).repartition(START_DATE, PIECE)


def stored_trips(rows: DataFrame) -> DataFrame:
    """The rows of the stored raw trip table that normalised rows make up, dealt out by start day."""
    reduced = reduce_by_key(dealt_by_day(as_stored(rows)), order_col="first_file", last_col="source_file",
                            keep_first_file="first_file", dealt_by=(START_DATE, PIECE))
    return reduced.withColumn(START_DATE, F.to_date("started_at"))


def initial_load(store: Warehouse, rows: DataFrame, table: str = RAW_TRIPS) -> DataFrame:
    """Write the reduced raw trip table in one pass as the store's base version."""
    store.overwrite(table, stored_trips(rows), by=START_DATE, dealt=True)
    return raw_trip_view(store, table)


def merge_into_store(store: Warehouse, rows: DataFrame, table: str = RAW_TRIPS) -> DataFrame:
    """Merge normalised rows into the stored raw trip table (merge on read).

    The first load writes the reduced base version. Later merges append
    their rows to a trip log; the raw table is base plus log reduced per
    trip_id (columns from the smallest file, source_file the greatest). The
    rule is order-independent and idempotent, so replaying rows or merging
    files in any order or grouping gives the same table, and a merge only
    writes the new rows. ``compact_raw_trips`` folds the log into a new base.
    """
    add_to_store(store, rows, table)
    return raw_trip_view(store, table)


def add_to_store(store: Warehouse, rows: DataFrame, table: str = RAW_TRIPS) -> None:
    """Merge like ``merge_into_store``, without looking at the files of earlier merges."""
    if store.exists(table):
        store.add(TRIP_LOG, as_stored(rows), by=START_DATE)
    else:
        store.add(table, stored_trips(rows), by=START_DATE, dealt=True)


def raw_trip_view(store: Warehouse, table: str = RAW_TRIPS, where=None) -> DataFrame:
    """The raw trip table: base version and trip log reduced to one row per trip_id.

    ``where`` may select start days.
    """
    if not _has_log(store):
        stored = store.read(table)
        return (stored if where is None else stored.where(where)).select(*RAW_TRIP_COLUMNS)
    rows = _base_and_log(store, table)
    return _reduce_stored(rows if where is None else rows.where(where)).select(*RAW_TRIP_COLUMNS)


def _has_log(store: Warehouse) -> bool:
    """Whether loads have come in since the base version was written."""
    return bool(store.folders(TRIP_LOG))


def compact_raw_trips(store: Warehouse, table: str = RAW_TRIPS) -> DataFrame:
    """Fold the trip log into a new base version and start an empty log version.

    Readers see both changes at once. Nothing is deleted: the previous files stay on disk.
    """
    if not _has_log(store):
        return store.read(table).select(*RAW_TRIP_COLUMNS)
    with store.run():
        written = store.overwrite(table, _reduce_stored(_base_and_log(store, table)), by=START_DATE)
        store.empty(TRIP_LOG)
    return written.select(*RAW_TRIP_COLUMNS)


def start_days(rows: DataFrame) -> list:
    """The UTC days on which the trips in ``rows`` start; None stands for trips without a start."""
    return [r[0] for r in rows.select(F.to_date("started_at")).distinct().collect()]


def trips_of_days(store: Warehouse, days: list, table: str = RAW_TRIPS) -> DataFrame:
    """The stored trips that start on ``days``, read from the files of these days alone."""
    day = F.col(START_DATE)
    # Equality with a list never holds for NULL.
    on_days = day.isin([d for d in days if d is not None])
    return raw_trip_view(store, table, on_days | day.isNull() if None in days else on_days)


def upsert_by_day(store: Warehouse, rows: DataFrame, days: list, table: str = RAW_TRIPS, paths: bool = False) -> None:
    """Upsert ``rows``, which start on ``days``: known trips get a new duration and source file only.

    A trip's start is part of its id, so the files of all other days stay as they are.
    With ``paths`` each ``source_file`` is a path, and its last part is kept.
    """
    compact_raw_trips(store, table)
    merged = merge_in_load_order(trips_of_days(store, days, table), rows)
    if paths:
        merged = merged.withColumn("source_file", F.element_at(F.split("source_file", "/"), -1))
    store.replace_parts(table, as_stored(merged), days)


def upsert_in_load_order(store: Warehouse, batches: list[DataFrame], table: str = RAW_TRIPS) -> DataFrame:
    """Load batches one after another with conflict updates of duration and source file.

    A trip already present keeps every column from its first load except
    ``duration_seconds`` and ``source_file``. Each batch makes a new version of the
    table, for which only the start days of its trips are written anew.
    """
    for rows in batches:
        if store.exists(table):
            upsert_by_day(store, rows, start_days(rows), table)
        else:
            initial_load(store, rows, table)
    return raw_trip_view(store, table)


def trip_load_counts(rows: DataFrame) -> DataFrame:
    """Rows read per source file, counting repeated rows each time."""
    return load_counts(rows)


def duplicate_trip_report(rows: DataFrame) -> DataFrame:
    """Trips delivered more than once and whether the copies disagree.

    Copies disagree when they differ in any column other than
    ``source_file`` (NULL equals NULL): the smallest and greatest row of the
    other columns then differ. Everything is a partial aggregation per trip.
    """
    others = [c for c in RAW_TRIP_COLUMNS if c not in ("trip_id", "source_file")]
    row = F.struct(*others)
    agg = rows.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_file").alias("files"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
        F.min(row).alias("__lo"),
        F.max(row).alias("__hi"),
    )
    return agg.where(F.col("copies") > 1).select(
        "trip_id", "copies", "files", "first_file", "last_file", (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("conflicting")
    )


def validate_trip_rows(rows_with_raw: DataFrame) -> DataFrame:
    """One row per input row and reason its values could not be trusted.

    ``rows_with_raw`` is the normalised rows with their raw text
    (``normalise_trip_rows(..., keep_raw=True)``).
    """
    raw = F.col

    def unread(text, parsed):
        return raw(text).isNotNull() & raw(parsed).isNull()

    bad_time = unread("raw_started_at", "started_at") | unread("raw_ended_at", "ended_at")
    missing_time = raw("raw_started_at").isNull() | raw("raw_ended_at").isNull()
    bad_coord = None
    for c in ("start_lat", "start_lng", "end_lat", "end_lng"):
        u = unread(f"raw_{c}", c)
        bad_coord = u if bad_coord is None else (bad_coord | u)
    ends_before = raw("started_at").isNotNull() & raw("ended_at").isNotNull() & (raw("ended_at") < raw("started_at"))
    reasons = F.array(
        F.when(bad_time, F.lit("bad_time")),
        F.when(missing_time, F.lit("missing_time")),
        F.when(bad_coord, F.lit("bad_coordinate")),
        F.when(ends_before, F.lit("ends_before_start")),
    )
    flagged = rows_with_raw.select("source_file", "trip_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return flagged


def empty_raw_tables(spark) -> dict[str, DataFrame]:
    """Typed, empty raw tables: the keyed trip table and the four document logs."""
    log_schema = "ts timestamp, doc string"
    return {
        RAW_TRIPS: spark.createDataFrame([], RAW_TRIP_SCHEMA),
        "gbfs_station_information": spark.createDataFrame([], log_schema),
        "gbfs_station_status": spark.createDataFrame([], log_schema),
        "gbfs_system_regions": spark.createDataFrame([], log_schema),
        "weather_raw": spark.createDataFrame([], log_schema),
    }


def ensure_raw_tables(store: Warehouse) -> None:
    """Create any raw table that does not exist yet, empty and typed."""
    for name, df in empty_raw_tables(store.spark).items():
        if not store.exists(name):
            initial_load(store, df) if name == RAW_TRIPS else store.overwrite(name, df)
