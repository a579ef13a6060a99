"""Build landed feed-file rows from small Python documents (all made up for tests)."""

from __future__ import annotations

import datetime as dt
import json


def feed_rows(spark, docs):
    """``docs``: list of (snapshot, feed, document dict or raw text, landed_at or None)."""
    rows = []
    for snapshot, feed, doc, landed in docs:
        text = doc if isinstance(doc, str) else json.dumps(doc)
        poll = dt.datetime.strptime(snapshot, "%Y%m%dT%H%M%SZ")
        rows.append((f"gbfs/{snapshot}/{feed}.json", landed or poll + dt.timedelta(seconds=5), text))
    return spark.createDataFrame(rows, "path string, landed_at timestamp, doc string")


def station(station_id, short_name=..., region_id="12", **extra):
    s = {"station_id": station_id, "name": extra.pop("name", f"Station {station_id}"), "lat": 40.75, "lon": -74.0,
         "region_id": region_id, "capacity": 10, "station_type": "classic", "has_kiosk": True,
         "eightd_has_key_dispenser": False, "electric_bike_surcharge_waiver": False, "rental_methods": ["KEY"]}
    if short_name is not ...:
        s["short_name"] = short_name
    s.update(extra)
    return s


def info(stations, last_updated=None):
    d = {"ttl": 5, "data": {"stations": stations}}
    if last_updated is not None:
        d["last_updated"] = last_updated
    return d


def status(stations, last_updated=None):
    d = {"data": {"stations": stations}}
    if last_updated is not None:
        d["last_updated"] = last_updated
    return d


def regions(items):
    return {"data": {"regions": [{"region_id": r, "name": n} for r, n in items]}}
