"""Station rankings are exact and approximate reports within their stated bounds on skewed data."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from velovault.plans import reports


def raw_trips(spark, rows):
    return spark.createDataFrame(rows, "start_station_id string, end_station_id string, started_at timestamp, ended_at timestamp")


def test_busiest_stations(spark):
    import datetime as dt

    rnd = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = [(f" s{min(int(rnd.expovariate(0.05)), 400)}", "x", t0, t0) for _ in range(20000)]
    df = raw_trips(spark, rows)
    out = reports.busiest_stations(df).collect()
    exact = {}
    for s, *_ in rows:
        k = s.strip().upper()
        exact[k] = exact.get(k, 0) + 1
    top = sorted(((-c, s) for s, c in exact.items()))[:20]
    assert [(r["rank"], r["station_id"], r["trips_estimate"]) for r in out] == [(i, s, -c) for i, (c, s) in enumerate(top, 1)]


def test_quantiles_and_distinct_routes(spark):
    import datetime as dt

    rnd = random.Random(11)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(30000):
        start = t0 + dt.timedelta(minutes=rnd.randint(0, 3 * 1440 - 1))
        rows.append(("HOT" if i % 3 == 0 else f"s{rnd.randint(0, 50)}", f"e{rnd.randint(0, 400)}", start,
                     start + dt.timedelta(seconds=rnd.randint(-60, 7200))))
    rows.append(("TINY", "e1", t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=5, minutes=3)))
    df = raw_trips(spark, rows)
    approx = {r["station_id"]: r for r in reports.approx_duration_quantiles(df).collect()}
    exact = {r["station_id"]: r for r in reports.duration_percentiles_by_station(df).collect()}
    values = {}
    for s, _, a, b in rows:
        values.setdefault(s.strip().upper(), []).append((b - a).total_seconds() / 60)
    for s, vs in values.items():
        vs.sort()
        n = len(vs)
        assert exact[s]["p50_minutes"] == vs[math.ceil(0.5 * n) - 1] and approx[s]["trips"] == n
        assert exact[s]["p90_minutes"] == vs[math.ceil(0.9 * n) - 1]
        for p, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            v = approx[s][col]
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            # The k-th smallest value covers the ranks (k - 1, k].
            assert lo - 1 <= p * n + 0.01 * n and hi >= p * n - 0.01 * n
    routes = {r["trip_date"]: r for r in reports.approx_distinct_routes_per_day(df).collect()}
    per_day = {}
    for s, e, a, _ in rows:
        per_day.setdefault(a.date(), set()).add((s.upper(), e.upper()))
    for day, pairs in per_day.items():
        est = routes[day]["routes_estimate"]
        if len(pairs) <= 100:
            assert est == len(pairs)
        else:
            assert abs(est - len(pairs)) <= 0.05 * len(pairs)
    assert df.where(F.col("start_station_id") == "TINY").count() == 1
