"""Feed-file reports: newest directory, completeness, validation, freshness.

All of them read the landed file table once; per-document JSON work happens
in the task holding the document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.functions.parsing import castable_boolean, castable_double, castable_int, castable_long
from velovault.operators.documents import ARRAY_PATHS, STATION_INFORMATION_SCHEMA, STATION_STATUS_SCHEMA
from velovault.operators.snapshots import EXPECTED_FEEDS, LOGGED_FEEDS, describe_files, newest_directory, feed_of

# Leaves cast by station information staging, by target type.
INFO_CASTS = {"lat": "double", "lon": "double", "capacity": "int", "has_kiosk": "boolean",
              "eightd_has_key_dispenser": "boolean", "electric_bike_surcharge_waiver": "boolean"}
# Leaves cast by station status staging, by target type.
STATUS_CASTS = {"num_bikes_available": "int", "num_bikes_disabled": "int", "num_docks_available": "int",
                "num_docks_disabled": "int", "is_installed": "boolean", "is_renting": "boolean",
                "is_returning": "boolean", "last_reported": "bigint", "eightd_has_available_keys": "boolean"}
_CASTABLE = {"int": castable_int, "double": castable_double, "boolean": castable_boolean, "bigint": castable_long}


def latest_snapshot_dir(files: DataFrame) -> DataFrame:
    newest = newest_directory(files)
    return newest.select("snapshot", feed_of("path").alias("feed"), "landed_at")


def snapshot_completeness(files: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per poll directory: files, missing expected feeds, unparsable and late files."""
    d = describe_files(files)
    late = F.col("landed_at") > F.col("poll_time") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    per = d.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("files"),
        F.collect_set("feed").alias("__feeds"),
        F.count(F.when(~F.col("parses"), 1)).alias("unparsable"),
        F.count(F.when(late, 1)).alias("late_files"),
    )
    expected = F.array(*[F.lit(f) for f in sorted(EXPECTED_FEEDS)])
    return per.select(
        "snapshot",
        "files",
        F.array_join(F.array_sort(F.array_except(expected, F.col("__feeds"))), ",").alias("missing"),
        "unparsable",
        "late_files",
    )


def _bad_leaf(schema: str, array_field: str, casts: dict) -> F.Column:
    parsed = F.from_json(F.col("doc"), schema)
    elements = parsed["data"][array_field]

    def bad(e):
        out = F.lit(False)
        for leaf, target in casts.items():
            v = e[leaf]
            out = out | ~_CASTABLE[target](v)
        return out

    return F.coalesce(F.exists(elements, bad), F.lit(False))


def validate_snapshot_files(files: DataFrame) -> DataFrame:
    """One row per problem file: ``not_json``, else ``no_array``, else ``bad_value``."""
    d = describe_files(files)
    feed = F.col("feed")
    array_text = F.coalesce(
        *[F.when(feed == f, F.get_json_object(F.col("doc"), p)) for f, p in ARRAY_PATHS.items()]
    )
    has_array = F.json_array_length(array_text).isNotNull()
    info_bad = _bad_leaf(STATION_INFORMATION_SCHEMA, "stations", INFO_CASTS)
    status_bad = _bad_leaf(STATION_STATUS_SCHEMA, "stations", STATUS_CASTS)
    reason = (
        F.when(~F.col("parses"), F.lit("not_json"))
        .when(feed.isin(*LOGGED_FEEDS) & ~has_array, F.lit("no_array"))
        .when((feed == "station_information") & info_bad, F.lit("bad_value"))
        .when((feed == "station_status") & status_bad, F.lit("bad_value"))
    )
    return d.select("path", "feed", reason.alias("reason")).where(F.col("reason").isNotNull())


def feed_freshness(
    log: DataFrame, now: dt.datetime, warn_after: dt.timedelta, error_after: dt.timedelta
) -> DataFrame:
    """Age of each logged feed's newest document against warning and error ages."""
    spark = log.sparkSession
    feeds = spark.createDataFrame([(f,) for f in LOGGED_FEEDS], "feed string")
    latest = log.groupBy("feed").agg(F.max("ts").alias("latest_ts"))
    now_col = F.lit(now).cast("timestamp")
    joined = feeds.join(latest, "feed", "left")
    age = F.timestamp_diff("SECOND", F.col("latest_ts"), now_col)
    status = (
        F.when(F.col("latest_ts").isNull(), F.lit("error"))
        .when(age > F.lit(int(error_after.total_seconds())), F.lit("error"))
        .when(age > F.lit(int(warn_after.total_seconds())), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return joined.select("feed", "latest_ts", age.cast("bigint").alias("age_seconds"), status.alias("status"))


def assert_fresh(freshness: DataFrame) -> None:
    """Fail the run when any feed is in error."""
    bad = [r["feed"] for r in freshness.where(F.col("status") == "error").collect()]
    if bad:
        raise AssertionError(f"stale feeds: {', '.join(bad)}")
