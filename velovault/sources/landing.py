"""Landing tables: what the loaders receive, one Parquet table per input.

- ``trip_csv_rows``   trip CSV rows in the current layout, all text
- ``trip_csv_legacy`` trip CSV rows in the legacy layout, all text
- ``feed_files``      one row per landed feed file: path, landed_at, doc
- ``weather_stations`` the weather station list
- ``weather_daily``   daily observations, possibly fetched more than once

Reading goes through ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_CURRENT = "trip_csv_rows"
TRIP_LEGACY = "trip_csv_legacy"
FEED_FILES = "feed_files"
WEATHER_STATIONS = "weather_stations"
WEATHER_DAILY = "weather_daily"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trip_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Both trip layouts, as read (each keeps its own header names)."""
    return [read_table(spark, tables_dir, TRIP_CURRENT), read_table(spark, tables_dir, TRIP_LEGACY)]


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_FILES)


def weather_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEATHER_STATIONS)


def weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEATHER_DAILY)
