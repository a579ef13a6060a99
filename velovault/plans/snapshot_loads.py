"""Raw snapshot logs: one log per feed for the newest directory, or one log of every document.

The newest-directory load appends whole documents to ``gbfs_<feed>`` logs
(``ts``, ``doc``) and, like a plain append, adds the same rows again when run
twice (``velovault.operators.snapshots.not_yet_loaded`` guards against that
when wanted). The full load keeps one row per (feed, snapshot) in
``raw_snapshot_log`` and appends only documents not yet there, so loading the
same files again, or in several batches in any order, gives the same log.
Documents that do not parse go to a quarantine table with their path and
landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.operators.snapshots import LOGGED_FEEDS, latest_snapshot_log
from velovault.plans.concurrency import run_all
from velovault.sinks.tables import Warehouse
from velovault.sources.files import read_newest_feeds

ALL_LOG = "raw_snapshot_log"
QUARANTINE = "snapshot_quarantine"
REJECTED = "snapshot_rejects"


def feed_log_name(feed: str) -> str:
    return f"gbfs_{feed}"


def append_latest(store: Warehouse, log: DataFrame, rejected: DataFrame) -> DataFrame:
    """Append each logged feed's documents to its own log; returns feed, ts, doc of all logs."""
    log = log.persist()
    run_all({
        feed: (lambda f=feed: store.append(feed_log_name(f), log.where(F.col("feed") == f).select("ts", "doc")))
        for feed in LOGGED_FEEDS
    })
    store.append(REJECTED, rejected)
    log.unpersist()
    out = None
    for feed in LOGGED_FEEDS:
        part = store.read(feed_log_name(feed)).select(F.lit(feed).alias("feed"), "ts", "doc")
        out = part if out is None else out.unionByName(part)
    return out


def load_feed_folder(store: Warehouse, folder: str, now) -> DataFrame:
    """Append the newest polled directory of a landing folder to the raw logs; returns what was loaded.

    A document's time is its ``last_updated``, else ``now``. Older directories never fill
    in for missing files; files that aren't valid JSON are listed in ``snapshot_rejects``.
    A folder without polls gives no rows.
    """
    log, rejected = latest_snapshot_log(read_newest_feeds(store.spark, folder, LOGGED_FEEDS), now)
    with store.run():
        append_latest(store, log, rejected)
        return store.overwrite("feed_folder_load", log.select("feed", "snapshot", "ts", "doc"))


def append_all(store: Warehouse, log: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Append documents whose (feed, snapshot) is not in the log yet; quarantine the rest."""
    existing = store.read(ALL_LOG)
    rows = log.select("feed", "snapshot", "ts", "doc")
    if existing is not None:
        rows = rows.join(existing.select("feed", "snapshot"), ["feed", "snapshot"], "left_anti")
    known = store.read(QUARANTINE)
    if known is not None:
        quarantine = quarantine.join(known.select("path"), "path", "left_anti")
    store.append(QUARANTINE, quarantine)
    return store.append(ALL_LOG, rows)
