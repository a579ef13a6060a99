"""Ingest trip CSV files as they land into the keyed raw trip table.

The file source tracks which files have been processed (its checkpoint is
the record of processed files). Each micro-batch names the files it
contains; those files are read by header layout, normalised and merged into
the raw trip table with the order-independent rule (columns from the
smallest source file, ``source_file`` the greatest). Merging is idempotent,
so a replayed batch changes nothing, and the final table equals one batch
load over all files whatever the arrival order or batch sizes.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velovault.plans import trips
from velovault.sinks.tables import Warehouse
from velovault.streaming.common import MAX_FILE_AGE
from velovault.sources.files import read_trip_csvs


def start_trip_file_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream over ``*.csv`` files under ``landing_dir``."""
    store = Warehouse(spark, warehouse_dir)
    reader = (
        spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("maxFileAge", MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # One row per file, whose content isn't read for it.
    arrivals = reader.load(landing_dir).select(F.col("_metadata.file_path").alias("file_path"))

    def batch(df: DataFrame, batch_id: int) -> None:
        paths = [unquote(r["file_path"]) for r in df.collect()]
        if not paths:
            return
        rows = trips.normalise_trip_rows(read_trip_csvs(spark, paths))
        trips.add_to_store(store, rows)

    writer = arrivals.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_trip_table(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The raw trip table the stream has built."""
    return trips.raw_trip_view(Warehouse(spark, warehouse_dir))
