"""Detours to the next station that helps, against all pairs; the feed documents are made up for the test."""

import json
import math
import random

from feeds import info, station, status

from velovault.plans import availability
from velovault.session import prepare


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_elements_are_dealt_out_before_they_are_sorted(spark):
    docs = spark.createDataFrame([("20240101T100000Z", json.dumps(status([])))], "snapshot string, doc string")
    first = availability.first_per_station_snapshot(availability.station_availability_timeline(docs))
    plan = first._jdf.queryExecution().executedPlan().toString()
    # Below the shuffle stands what happens in the tasks that read documents.
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan.partition("Exchange ")[2]


def test_detours_equal_all_pairs(spark):
    prepare(spark)
    draw = random.Random(4)
    polls = ["20240101T100000Z", "20240101T110000Z", "20240101T120000Z"]
    documents, expected = {"info": [], "status": []}, {}
    for poll in polls:
        stations, states = [], {}
        for i in range(40):
            # The last two stations lie far away; in the last poll nobody has a dock.
            place = (40.7 + draw.random() / 10, -74 + draw.random() / 10) if i < 38 else (-33.0 - i, 151.0)
            stations.append(station(f"s{i:02d}", lat=place[0], lon=place[1]))
            docks = 0 if poll == polls[-1] else draw.choice([None, 0, 0, 3])
            states[f"s{i:02d}"] = (place, draw.choice([None, 0, 2]), docks, draw.choice([None, 0, 1]), draw.choice([None, 0, 1]))
        rows = [{"station_id": s, "num_bikes_available": b, "num_docks_available": d, "is_renting": r, "is_returning": t}
                for s, (_, b, d, r, t) in states.items()]
        rows += [{"station_id": "s00", "num_bikes_available": 9}, {"station_id": "unplaced", "num_bikes_available": 5, "num_docks_available": 5}]
        documents["info"].append((poll, info(stations)))
        documents["status"].append((poll, status(rows)))
        for need, count, flag in (("bike", 1, 3), ("dock", 2, 4)):
            offers = {s: bool(v[count] and v[flag] != 0) for s, v in states.items() if v[count] is not None}
            for s in (s for s, offered in offers.items() if not offered):
                found = min(((km(states[s][0], states[o][0]), o) for o, offered in offers.items() if offered), default=(None, None))
                expected[poll, s, need] = found

    def docs(kind):
        return spark.createDataFrame([(p, json.dumps(d)) for p, d in documents[kind]], "snapshot string, doc string")

    timeline = availability.station_availability_timeline(docs("status"))
    got = availability.station_detours(timeline, docs("info")).collect()
    assert {(r.snapshot, r.station_id, r.need) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        distance, other = expected[r.snapshot, r.station_id, r.need]
        assert r.other_station_id == other and (other is None or math.isclose(r.distance_km, distance, rel_tol=1e-9))
