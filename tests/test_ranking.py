"""Salted top-k agrees with brute force on a hot group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from velovault.operators.ranking import top_k_per_group


def test_top_k_per_group_with_a_hot_group(spark):
    rnd = random.Random(2)
    rows = [("hot" if i % 3 else f"d{i % 4}", f"s{rnd.randint(0, 40)}", f"e{rnd.randint(0, 40)}") for i in range(5000)]
    counts = spark.createDataFrame(rows, "day string, s string, e string").groupBy("day", "s", "e").count()
    ranked = top_k_per_group(counts, ["day"], [F.col("count").desc(), F.col("s"), F.col("e")], 10, ["s", "e"], salts=8)
    got = {}
    for r in ranked.collect():
        got.setdefault(r["day"], []).append((r["rank"], r["s"], r["e"], r["count"]))
    tally = {}
    for d, s, e in rows:
        tally[(d, s, e)] = tally.get((d, s, e), 0) + 1
    for day in {d for d, _, _ in rows}:
        expected = sorted(((-c, s, e) for (d, s, e), c in tally.items() if d == day))[:10]
        assert [(x[1], x[2], x[3]) for x in sorted(got[day])] == [(s, e, -c) for c, s, e in expected]
        assert [x[0] for x in sorted(got[day])] == list(range(1, len(expected) + 1))
