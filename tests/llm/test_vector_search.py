import numpy as np
import pytest

from velovault.llm import box_trees, projection_forest
from velovault.llm.box_trees import highest_products
from velovault.llm.projection_forest import approximate_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture
def vectors():
    random = np.random.default_rng(5)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(random.standard_normal((900, 16)).astype(np.float32))]
    rows += [(900 + i, rows[40][1], "copy") for i in range(60)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return rows + [(2000 + 20 * i, v, None) for i, v in enumerate(odd)]


def expected(rows, whole):
    kept = [(i, np.array(v, float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and (whole or any(v))]
    ids, points = np.array([i for i, _ in kept]), np.array([v for _, v in kept])
    points = np.floor(64 * points) if whole else points
    out = {}
    for q in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[q]
        out[int(ids[q])] = [(int(ids[k]), scores[k]) for k in np.lexsort((ids, -scores)) if k != q][:20]
    return out


def by_query(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("size", [20_000, 300])
def test_exact_search_equals_brute_force(spark, vectors, monkeypatch, size):
    monkeypatch.setattr(box_trees, "ROWS_A_SHARD", size)
    monkeypatch.setattr(box_trees, "QUERIES_A_BLOCK", 30)
    assert by_query(highest_products(spark.createDataFrame(vectors, SCHEMA), leaf=32)) == expected(vectors, True)


def test_approximate_search_finds_nine_in_ten(spark, vectors, monkeypatch):
    monkeypatch.setattr(projection_forest, "ROWS_A_SHARD", 500)
    true, got = expected(vectors, False), by_query(approximate_neighbours(spark.createDataFrame(vectors, SCHEMA), leaf=20))
    assert true.keys() == got.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in true[q]} & {i for i, _ in got[q]}) / 20 for q in true]) >= 0.9


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert highest_products(empty).count() == approximate_neighbours(empty).count() == 0
