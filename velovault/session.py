"""Session settings every job relies on, and the shared work folder.

Jobs pin the session time zone to UTC (all landing times are UTC), keep
adaptive execution on so joins and partition counts are re-planned from
runtime sizes, and write timestamps as TIMESTAMP_MICROS so Parquet min/max
statistics allow pushed time filters to skip row groups.

Intermediate and output tables go to the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent on a local-mode
session (tests, a laptop) do we create a folder of our own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; a local-mode session without one gets a fresh
    folder of its own. A cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc is None:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running warehouse jobs"
        )
    root = tempfile.mkdtemp(prefix="velovault-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/velovault/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path

