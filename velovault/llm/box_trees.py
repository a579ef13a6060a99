"""Exact search for the highest inner products, with a KD-tree for every shard.

Trees split at the median of their widest dimension and keep the tight bounding
box of every leaf and node. No vector in a box can score higher with a query than
the sum over dimensions of the better end of the box, so a query opens the most
promising boxes first and stops at the first whose bound is below its ``k``-th
score so far. That score is found in one shard and carried to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.llm.projection_forest import best
from velovault.llm.shared import stored
from velovault.llm.vector_shards import dealt, matrix, nearest, search, whole_vectors

ROWS_A_SHARD = 20_000
QUERIES_A_BLOCK = 20_000
#: Sums of products below this are whole numbers in double precision.
EXACT = 2.0**53


class BoxTree:
    """A KD-tree over the rows of a matrix of whole numbers."""

    def __init__(self, vectors: np.ndarray, leaf: int):
        self.order = np.arange(len(vectors))
        self.spans: list[tuple[int, int]] = []
        self.below: list[tuple[int, int] | None] = []
        low, high = [], []
        waiting = [(0, len(vectors))]
        for first, last in waiting:  # grows meanwhile: a node's two children follow one another
            own = vectors[self.order[first:last]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            self.spans.append((first, last))
            widths = high[-1] - low[-1]
            if last - first <= leaf or not widths.any():
                self.below.append(None)
                continue
            half = (last - first) // 2
            self.order[first:last] = self.order[first:last][np.argpartition(own[:, widths.argmax()], half)]
            self.below.append((len(waiting), len(waiting) + 1))
            waiting += [(first, first + half), (first + half, last)]
        self.low, self.high = np.array(low), np.array(high)
        self.vectors = vectors[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the highest score that the node's box allows."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def top(self, query: np.ndarray, bounds: list[float], name: int, ids: np.ndarray, k: int, least: float):
        """Ids and scores of the ``k`` best rows that score ``least`` or more; ``ids`` are in the tree's order."""
        names, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= least:
            _, node = heapq.heappop(queue)
            if self.below[node]:
                for child in self.below[node]:
                    if bounds[child] >= least:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            first, last = self.spans[node]
            own = self.vectors[first:last] @ query
            good = np.flatnonzero((own >= least) & (ids[first:last] != name))
            if len(good):
                names, scores = np.concatenate([names, ids[first:last][good]]), np.concatenate([scores, own[good]])
                top = best(scores, names, k)
                names, scores = names[top], scores[top]
                if len(scores) == k:
                    least = max(least, scores[-1])
        return names, scores


def highest_products(
    rows: DataFrame,
    is_query: str = "id % 20 = 0",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    scale: float = 64.0,
    leaf: int = 512,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: exactly the ``k`` highest integer inner products of each query.

    A component x counts as floor(scale * x). Queries are the rows for which the
    SQL condition ``is_query`` over ``id`` holds, candidates all rows but the
    query's own; ties go to the smaller id, and fewer candidates than ``k`` give
    fewer rows. See ``whole_vectors`` for the rows that take no part.
    """
    clean = whole_vectors(rows, id_col, vector_col, zero=True)
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(scale)).cast("double"))
    clean = stored(clean.select("id", whole.alias("vector")), "whole-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, asked, longest = clean.agg(F.count("*"), F.count_if(F.expr(is_query)), F.max(squares)).first()
    shards, blocks = max(1, -(-total // ROWS_A_SHARD)), max(1, -(-asked // QUERIES_A_BLOCK))
    number = np.float64 if (longest or 0) < EXACT else np.int64

    def within(queries: pa.Table, own: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(own):
            tree = BoxTree(matrix(own["vector"]).astype(number), leaf)
            ids = own["id"].to_numpy()[tree.order]
            asked, names, least = matrix(queries["vector"]).astype(number), queries["id"], queries["least"]
            for first in range(0, len(asked), 256):
                part = asked[first : first + 256]
                for i, bounds in enumerate(tree.bounds(part).tolist(), first):
                    floor = least[i].as_py()
                    found, scores = tree.top(
                        asked[i], bounds, names[i].as_py(), ids, k, -np.inf if floor is None else floor
                    )
                    out.append((np.full(len(found), names[i].as_py()), found, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    rows = clean.withColumn("shard", dealt("id", shards))
    home = dealt("id", shards)
    queries = clean.where(is_query)
    first = queries.withColumn("shards", F.array(home)).withColumn("least", F.lit(None).cast("long"))
    near = stored(search(rows, first, within, "long", shards, blocks), "first-shard")
    if shards == 1:
        return nearest(near, k)
    reached = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    rest = queries.join(reached, "id", "left").select(
        "id", "vector", "least", F.array_remove(F.expr(f"sequence(0, {shards - 1})"), home).alias("shards")
    )
    return nearest(near.unionAll(search(rows, rest, within, "long", shards, blocks)), k)
