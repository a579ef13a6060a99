"""Raw tables created empty take later loads, and a repeated load adds nothing."""

import json

from velovault import jobs
from velovault.functions.parsing import is_json, parse_decimal
from velovault.plans import trips
from velovault.session import new_work_dir, prepare
from velovault.sinks.tables import Warehouse


def test_load_into_created_tables_twice(spark, small):
    prepare(spark)
    store = Warehouse(spark, new_work_dir(spark, "raw-tables-test"))
    trips.ensure_raw_tables(store)
    rows = jobs.trip_rows(spark, small)
    first = trips.merge_into_store(store, rows).count()
    assert first == rows.select("trip_id").distinct().count()
    assert trips.merge_into_store(store, rows).count() == first


def test_text_that_only_looks_valid(spark):
    texts = [("40.7", 40.7), (" -1e2 ", -100.0), ("40.7d", None), ("0x1p3", None), ("NaN", None), (None, None), ("1e999", None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "i int, t string")
    assert [r.d for r in df.select("i", parse_decimal("t").alias("d")).orderBy("i").collect()] == [d for _, d in texts]
    docs = [(json.dumps({"a": "it\"s 'x'"}), True), ('{"a":1} xyz', False), ('{"a":1}}', False), ("{'a':1}", False), (None, False)]
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(docs)], "i int, d string")
    assert [r.j for r in df.select("i", is_json("d").alias("j")).orderBy("i").collect()] == [j for _, j in docs]
