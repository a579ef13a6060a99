"""Shared fixtures: one local Spark session and the landing-table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from compare import tables


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="velovault-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("velovault-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return tables("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return tables("sf0.01")
