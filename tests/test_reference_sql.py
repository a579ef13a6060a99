"""Every job with reference SQL returns the same rows as that SQL (DuckDB), as multisets.

All jobs run on sf0.01; the jobs most exposed to NULLs, repeated rows and
repeated keys also run on the small table set built to contain them.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, tables
from velovault import jobs
from velovault.plans import duckdb_sql

DIRTY_ROW_JOBS = [
    "normalise_trip_rows", "load_raw_trips", "duplicate_trip_report", "validate_trip_rows", "upsert_trip_batches",
    "dim_station_current", "fct_trips_point_in_time", "sat_station_status", "station_empty_full_time",
    "upsert_weather_daily", "top_routes_per_day", "duration_percentiles_by_station",
]
CASES = [(name, "sf0.01") for name in sorted(duckdb_sql.ALL)]
if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
    CASES += [(name, "odd") for name in DIRTY_ROW_JOBS]


@pytest.mark.parametrize(("name", "scale"), CASES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = tables(scale)
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(duckdb_sql.ALL[name]).fetchall()
    columns = [c[0] for c in con.description]
    assert df.columns == columns
    problem = diff(df.collect(), expected)
    assert not problem, problem
