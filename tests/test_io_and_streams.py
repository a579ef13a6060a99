"""Sinks, file sources and streams on small made-up files; streams must equal batch."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from feeds import  status
from velovault.plans import  trips
from velovault.session import new_work_dir
from velovault.sinks.files import land_documents, read_landed_documents
from velovault.sinks.tables import Warehouse


def test_landed_documents_round_trip(spark):
    docs = spark.createDataFrame(
        [("20240101T000000Z", "station_status", '{"a": "line\\nbreak"}\n'), ("20240101T000000Z", "system_regions", "{}")],
        "snapshot string, feed string, doc string",
    )
    path = new_work_dir(spark, "landing-test")
    land_documents(docs, path)
    land_documents(docs, path)
    back = read_landed_documents(spark, path)
    assert sorted(back.collect()) == sorted(docs.collect())


def _write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


CUR_HEADER = ["ride_id", "member_casual", "started_at", "ended_at", "start_station_id", "end_station_id", "start_station_name"]
LEG_HEADER = ["Start Station ID", "starttime", "stoptime", "End Station ID", "usertype", "bikeid"]


def _trip_files(root):
    os.makedirs(root, exist_ok=True)
    a = os.path.join(root, "202401-a.csv")
    b = os.path.join(root, "202312-legacy.csv")
    c = os.path.join(root, "202401-b.csv")
    _write_csv(a, CUR_HEADER, [["r1", "member", "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", "Alpha, the first"],
                               ["r2", "casual", "2024-01-01 09:00:00", "", "A", "", ""]])
    _write_csv(b, LEG_HEADER, [["A", "12/1/2023 8:00:00", "12/1/2023 8:30:00", "B", "Customer", "123"]])
    _write_csv(c, CUR_HEADER, [["r1", "member", "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", "ALPHA"]])
    return [a, b, c]


def _land_feed(root, snapshot, feed, doc, landed):
    path = os.path.join(root, "gbfs", snapshot, f"{feed}.json")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(doc if isinstance(doc, str) else json.dumps(doc))
    t = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))
    return path


def test_compaction_keeps_rows(spark):
    store = Warehouse(spark, new_work_dir(spark, "compact-test"))
    for i in range(3):
        store.append("t", spark.createDataFrame([(i, f"r{i}")], "k int, v string"))
    before = sorted(store.read("t").collect())
    after = store.compact("t", target_files=1)
    assert sorted(after.collect()) == before and len(after.inputFiles()) == 1


def test_later_trip_files_are_merged_without_reading_earlier_ones(spark, monkeypatch):
    store = Warehouse(spark, new_work_dir(spark, "trip-merges"))
    rows = trips.normalise_trip_rows([spark.createDataFrame([("r1", "2024-01-01 08:00:00", "a.csv")], "ride_id string, started_at string, source_file string")])
    trips.add_to_store(store, rows)
    with monkeypatch.context() as patched:
        patched.setattr(store, "_read", lambda *_: pytest.fail("reads a table"))
        trips.add_to_store(store, rows.withColumn("source_file", F.lit("b.csv")))
    assert [r["source_file"] for r in trips.raw_trip_view(store).collect()] == ["b.csv"]
