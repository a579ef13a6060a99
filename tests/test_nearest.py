"""The grid nearest-neighbour search agrees with brute force, ties included."""

from __future__ import annotations

import math
import random

from velovault.operators.nearest import nearest


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    cands = [(f"w{i:03d}", rnd.uniform(40.4, 41.0), rnd.uniform(-74.4, -73.6)) for i in range(60)]
    cands += [("w900", 40.75, -74.0), ("w899", 40.75, -74.0)]  # same position: tie by id
    cands += [("far1", -33.9, 151.2), ("pole", 89.9, 10.0), ("date", 10.0, 179.9)]
    points = [(f"p{i}", rnd.uniform(40.3, 41.1), rnd.uniform(-74.5, -73.5)) for i in range(80)]
    points += [("q1", 40.75, -74.0), ("q2", -40.0, 150.0), ("q3", 89.0, -170.0), ("q4", 12.0, -179.9),
               ("q5", 0.0, 0.0), ("q6", None, 1.0)]
    pdf = spark.createDataFrame(points, "pid string, lat double, lon double")
    cdf = spark.createDataFrame(cands, "cid string, lat double, lon double")
    got = {r["pid"]: (r["cid"], r["distance_km"]) for r in nearest(pdf, cdf, "pid", "lat", "lon", "cid", "lat", "lon").collect()}
    for pid, lat, lon in points:
        if lat is None:
            assert pid not in got
            continue
        best = min(((haversine(lat, lon, cl, cn), cid) for cid, cl, cn in cands))
        assert got[pid][0] == best[1], pid
        assert math.isclose(got[pid][1], best[0], rel_tol=1e-9, abs_tol=1e-9)
    assert got["q1"][0] == "w899"


def test_candidates_of_other_groups_do_not_count(spark):
    points = spark.createDataFrame([(1, "a", 40.0, -74.0), (2, "b", 40.0, -74.0), (3, "c", 40.0, -74.0)], "pid int, day string, lat double, lon double")
    candidates = spark.createDataFrame([("x", "a", 41.0, -74.0), ("y", "b", 40.0, -74.1), ("z", "a", 10.0, 9.0)], "cid string, day string, lat double, lon double")
    found = nearest(points, candidates, "pid", "lat", "lon", "cid", "lat", "lon", within="day").collect()
    assert {(r.pid, r.cid) for r in found} == {(1, "x"), (2, "y")}


def test_many_points_far_from_every_candidate(spark):
    rnd = random.Random(3)
    cands = [(i, 40.7 + rnd.gauss(0, 0.05), -74 + rnd.gauss(0, 0.05)) for i in range(300)]
    cands += [(300, 90.0, 0.0), (301, -90.0, 50.0), (302, 0.0, 180.0), (303, 0.0, -180.0), (304, -35.0, 36.0)]
    points = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(1500)] + [(1500, 0.0, 180.0), (1501, -90.0, -180.0)]
    found = nearest(
        spark.createDataFrame(points, "pid int, lat double, lon double"), spark.createDataFrame(cands, "cid int, lat double, lon double"),
        "pid", "lat", "lon", "cid", "lat", "lon",
    )
    got = {r.pid: (r.cid, r.distance_km) for r in found.collect()}
    assert len(got) == len(points)
    for pid, lat, lon in points:
        best = min(haversine(lat, lon, b, c) for _, b, c in cands)
        cid, distance = got[pid]
        assert math.isclose(distance, best, abs_tol=1e-6) and math.isclose(haversine(lat, lon, *cands[cid][1:]), best, abs_tol=1e-6)
    assert got[1500][0] == 302
