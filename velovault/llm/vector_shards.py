"""Searching all vectors of a table in shards that each fit one task.

Vectors are dealt out evenly to shards of a fixed size, and queries to blocks of
a fixed size; every block meets every shard in a task of its own, which returns
at most ``k`` neighbours a query. More rows mean more tasks, never larger ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score {kind}"


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, zero: bool) -> DataFrame:
    """``id``, ``vector``: the rows that can be compared, one for each id.

    Leaves out vectors that are null, empty or hold null or non-finite components,
    rows without an id and, unless ``zero``, vectors of zeros. Of rows that share
    an id the smallest vector counts.
    """
    x = F.col("vector")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    some = F.lit(True) if zero else F.exists(x, lambda v: v != 0)
    return (
        rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & (F.size(x) > 0) & whole & some)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def dealt(ids: str | Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(ids), F.lit(shards)).cast("int")


def search(
    rows: DataFrame,
    queries: DataFrame,
    within: Callable[[pa.Table, pa.Table], pa.Table],
    kind: str,
    shards: int,
    blocks: int,
) -> DataFrame:
    """Call ``within(queries, rows)`` for every block of queries and every shard they name.

    ``rows`` holds ``id``, ``vector`` and ``shard``, ``queries`` also the list
    ``shards`` to look in. Vectors of different lengths never meet.
    """
    length = F.size("vector").alias("length")
    rows = rows.select("id", "vector", "shard", length, F.explode(F.expr(f"sequence(0, {blocks - 1})")).alias("block"))
    # Both sides come from one table; new names for its columns tell them apart.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    queries = queries.withColumn("shard", F.explode("shards")).drop("shards")
    queries = queries.withColumn("length", length).withColumn("block", dealt(F.col("id") + 1, blocks))
    keys = ["shard", "block", "length"]
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(within, FOUND.format(kind=kind))


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, with ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
