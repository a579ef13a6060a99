"""File sinks: CSV folders and feed documents partitioned by snapshot and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV folder with a header; NULL values become empty cells.

    The folder must not exist yet: nothing already at ``path`` is replaced.
    """
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)


def land_documents(docs: DataFrame, path: str) -> None:
    """Write each document unchanged under ``snapshot=<name>/feed=<name>/``.

    ``docs`` has ``snapshot``, ``feed`` and ``doc``. A landed document never
    changes, so only (snapshot, feed) pairs not yet in the folder are
    written; landing the same documents twice leaves the same content and
    nothing already landed is replaced.
    """
    spark = docs.sparkSession
    new = docs.select("doc", "snapshot", "feed")
    try:
        landed = read_landed_documents(spark, path).select("snapshot", "feed").distinct()
        new = new.join(landed, ["snapshot", "feed"], "left_anti")
    except AnalysisException:
        pass
    new.write.mode("append").partitionBy("snapshot", "feed").text(path)


def read_landed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents written by ``land_documents``: snapshot, feed, doc.

    Each file holds one document followed by the line break the text writer
    adds, which is removed.
    """
    raw = spark.read.text(path, wholetext=True)
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(file_path, r"snapshot=([^/]+)/", 1).alias("snapshot"),
        F.regexp_extract(file_path, r"feed=([^/]+)/", 1).alias("feed"),
        F.regexp_replace(F.col("value"), r"\n\z", "").alias("doc"),
    )
