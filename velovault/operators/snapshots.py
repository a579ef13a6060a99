"""Landed feed documents: naming, snapshot time, validity and the raw logs.

A landed feed file lives at ``gbfs/<yyyyMMddTHHmmssZ>/<feed>.json``. The
directory name is the poll time (the snapshot); the file name is the feed.
A document's snapshot time ``ts`` is its top-level ``last_updated`` (epoch
seconds, number or numeric text) and otherwise a fallback: the poll time for
the full log, or the load time for the newest-directory load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velovault.functions.parsing import epoch_seconds_to_instant, is_json, snapshot_name_to_instant

# Feeds that have a raw log; system_information is landed but not loaded.
LOGGED_FEEDS = ("station_information", "station_status", "system_regions")
# Feeds a complete poll directory holds.
EXPECTED_FEEDS = ("station_information", "station_status", "system_information", "system_regions")


def snapshot_of(path) -> Column:
    """Directory name that holds the file: the poll time label."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -2)


def feed_of(path) -> Column:
    """File name without ``.json``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(F.element_at(F.split(p, "/"), -1), r"\.json$", "")


def last_updated_instant(doc) -> Column:
    """Top-level ``last_updated`` as a UTC instant, NULL when absent or not numeric."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return epoch_seconds_to_instant(F.get_json_object(d, "$.last_updated"))


def describe_files(files: DataFrame) -> DataFrame:
    """Add snapshot, feed, poll_time, parses, ts and ts_source to landed files.

    ``files`` has ``path``, ``landed_at`` and ``doc``. ``ts`` falls back to the
    poll time when the document has no usable ``last_updated``.
    """
    parses = is_json(F.col("doc"))
    lu = F.when(parses, last_updated_instant("doc"))
    poll = snapshot_name_to_instant(snapshot_of("path"))
    return files.select(
        "path",
        snapshot_of("path").alias("snapshot"),
        feed_of("path").alias("feed"),
        "landed_at",
        poll.alias("poll_time"),
        parses.alias("parses"),
        F.coalesce(lu, poll).alias("ts"),
        F.when(lu.isNotNull(), F.lit("last_updated")).otherwise(F.lit("poll_time")).alias("ts_source"),
        "doc",
    )


def all_snapshot_log(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every parsed document of the logged feeds, and the quarantined ones.

    Returns ``(log, quarantine)``: ``log`` has feed, snapshot, ts, doc (plus
    poll_time for downstream use); ``quarantine`` has path, landed_at, feed,
    snapshot for documents that do not parse.
    """
    described = describe_files(files).where(F.col("feed").isin(*LOGGED_FEEDS))
    log = described.where(F.col("parses")).select("feed", "snapshot", "ts", "doc", "poll_time")
    quarantine = described.where(~F.col("parses")).select("path", "landed_at", "feed", "snapshot")
    return log, quarantine


def newest_directory(files: DataFrame) -> DataFrame:
    """Files of the greatest poll directory name (text comparison).

    The name is fetched as one value from the paths alone. As a constant it
    reaches the scan, which then reads the documents of that directory only.
    """
    newest = files.agg(F.max_by("path", snapshot_of("path"))).first()[0] or ""
    return files.where(F.col("path").startswith(newest[: newest.rfind("/") + 1])).withColumn("snapshot", snapshot_of("path"))


def latest_snapshot_log(files: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """The newest directory's logged feeds, with ts falling back to ``now``.

    Returns ``(log, rejected)``; ``rejected`` lists newest-directory documents
    that do not parse.
    """
    newest = newest_directory(files).withColumn("feed", feed_of("path")).where(F.col("feed").isin(*LOGGED_FEEDS))
    parses = is_json(F.col("doc"))
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    typed = newest.withColumn("__parses", parses)
    log = typed.where(F.col("__parses")).select(
        "feed",
        F.coalesce(last_updated_instant("doc"), now_col).alias("ts"),
        "doc",
        "snapshot",
    )
    rejected = typed.where(~F.col("__parses")).select("path", "landed_at", "feed", "snapshot")
    return log, rejected


def not_yet_loaded(docs: DataFrame, log: DataFrame | None) -> DataFrame:
    """Documents whose (feed, snapshot time, content hash) is not in ``log`` yet.

    Makes appending the newest directory again a no-op, where a plain append
    would add the same documents a second time.
    """
    if log is None:
        return docs
    key = [F.col("feed"), F.col("ts"), F.md5(F.col("doc")).alias("__h")]
    loaded = log.select(*key).distinct()
    return docs.select("*", F.md5(F.col("doc")).alias("__h")).join(loaded, ["feed", "ts", "__h"], "left_anti").drop("__h")
