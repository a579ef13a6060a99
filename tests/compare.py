"""Compare a Spark result with rows from DuckDB as multisets, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDING_TABLES = ("trip_csv_rows", "trip_csv_legacy", "feed_files", "weather_stations", "weather_daily")


def tables(scale: str) -> str:
    """The landing tables of one scale, below the folder that ``TEST_DATA_DIR`` names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _coarse_key(row):
    return tuple((x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in row)


def diff(spark_rows, duck_rows, digits: int = 9, show: int = 5):
    """Return a description of the differences, or '' when equal as multisets."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return ""
    if len(a) == len(b):
        sa, sb = sorted(a, key=_coarse_key), sorted(b, key=_coarse_key)
        if all(_close(x, y) for x, y in zip(sa, sb)):
            return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return f"spark rows {len(a)} vs sql rows {len(b)}\nonly in spark: {only_a}\nonly in sql: {only_b}"
