"""Approximate nearest neighbours with forests of random-projection trees.

A tree halves its vectors again and again, each time along the direction between
two vectors drawn at random. A query descends all trees of a shard through one
priority queue, nearest margins first, until enough leaves are open; their
vectors are then ranked by the exact inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.llm.shared import ranges, stored
from velovault.llm.vector_shards import dealt, matrix, nearest, search, whole_vectors

ROWS_A_SHARD = 20_000
QUERIES_A_BLOCK = 20_000


class Forest:
    """Trees over the rows of one matrix; ``leaf`` is the most rows of a leaf."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf: int, seed: int = 7):
        # One more dimension evens out the lengths: the highest inner product then has the smallest angle.
        norms = (vectors**2).sum(axis=1)
        self.points = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
        self.normals: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.below: list[tuple[int, int]] = []
        self.leaves: list[np.ndarray] = []
        random = np.random.default_rng(seed)
        self.roots = [self._grow(np.arange(len(vectors)), leaf, random) for _ in range(trees)]
        self.planes = np.array(self.normals).reshape(len(self.normals), vectors.shape[1] + 1)[:, :-1]

    def _grow(self, rows: np.ndarray, leaf: int, random: np.random.Generator) -> int:
        """The number of a new node; leaves count down from -1."""
        if len(rows) <= leaf:
            self.leaves.append(rows)
            return -len(self.leaves)
        a, b = self.points[random.choice(rows, 2, replace=False)]
        normal = a - b
        if not normal.any():
            normal = random.standard_normal(len(a))
        normal /= np.linalg.norm(normal)
        along = self.points[rows] @ normal
        order = np.argpartition(along, len(rows) // 2)
        node = len(self.normals)
        self.normals.append(normal)
        self.cuts.append(float(along[order[len(rows) // 2]]))
        self.below.append((0, 0))
        half = len(rows) // 2
        self.below[node] = (self._grow(rows[order[:half]], leaf, random), self._grow(rows[order[half:]], leaf, random))
        return node

    def candidates(self, margins: list[float], least: int) -> np.ndarray:
        """Rows of the leaves nearest to a query, ``least`` or more counted with repeats, given its margin to every plane."""
        queue = [(-np.inf, root) for root in self.roots]
        found, total = [], 0
        while queue and total < least:
            far, node = heapq.heappop(queue)
            if node < 0:
                found.append(self.leaves[-node - 1])
                total += len(found[-1])
                continue
            low, high = self.below[node]
            margin = margins[node]
            heapq.heappush(queue, (max(far, margin), low))
            heapq.heappush(queue, (max(far, -margin), high))
        seen = np.zeros(len(self.points), bool)
        seen[np.concatenate(found)] = True
        return np.flatnonzero(seen)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def approximate_neighbours(
    rows: DataFrame,
    is_query: str = "id % 20 = 0",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    trees: int = 12,
    leaf: int = 100,
    search_share: float = 1.5,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` highest inner products found for each query.

    Queries are the rows for which the SQL condition ``is_query`` over ``id``
    holds, candidates all rows but the query's own. Every row is indexed, and a
    query opens leaves until they hold ``search_share`` times as many entries as
    its shard has rows (each row is in every tree). Fewer candidates than ``k``
    give fewer rows. See ``whole_vectors`` for the rows that take no part.
    """
    clean = stored(whole_vectors(rows, id_col, vector_col, zero=False), "vectors")
    total, asked = clean.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    shards, blocks = max(1, -(-total // ROWS_A_SHARD)), max(1, -(-asked // QUERIES_A_BLOCK))

    def within(queries: pa.Table, own: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(own):
            vectors, copy_of = np.unique(matrix(own["vector"]), axis=0, return_inverse=True)
            ids = own["id"].to_numpy()
            # Copies tie, so that only the k + 1 smallest ids of each vector can be among the k nearest.
            order = np.lexsort((ids, copy_of))
            start = np.searchsorted(copy_of[order], np.arange(len(vectors)))
            many = np.minimum(np.diff(np.append(start, len(ids))), k + 1)
            ids = ids[order]
            asked, names = matrix(queries["vector"]), queries["id"].to_numpy()
            forest = Forest(vectors, trees, leaf)
            least = max(leaf * trees, 4 * k, int(search_share * len(vectors)))
            for first in range(0, len(names), 256):
                part = asked[first : first + 256]
                margins = part / np.linalg.norm(part, axis=1, keepdims=True) @ forest.planes.T - np.array(forest.cuts)
                for name, query, margin in zip(names[first:], part, margins.tolist()):
                    near = forest.candidates(margin, least)
                    scores = np.repeat(vectors[near] @ query, many[near])
                    found = ids[ranges(start[near], many[near])]
                    scores, found = scores[found != name], found[found != name]
                    top = best(scores, found, k)
                    out.append((np.full(len(top), name), found[top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    rows = clean.withColumn("shard", dealt("id", shards))
    queries = clean.where(is_query).withColumn("shards", F.expr(f"sequence(0, {shards - 1})"))
    return nearest(search(rows, queries, within, "double", shards, blocks), k)
