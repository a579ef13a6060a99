"""Keyed upsert of raw trips on the content-derived ``trip_id``.

Two merge rules exist:

- ``reduce_by_key``: order-independent. Per key, ``source_file`` is the
  greatest file seen and every other column comes from the row of the
  smallest file, ties broken by the smallest column values. Used for a
  whole load and for streams, where arrival order must not matter.
- ``merge_in_load_order``: the upsert of a later batch into an existing
  table. A key already present keeps every column from its first load except
  ``duration_seconds`` and ``source_file``, which the later batch updates.

Both are one hash-partitioned aggregation (or full outer join) on the key.
Trip keys are near-unique, so no group is large and no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.operators.normalize import RAW_TRIP_COLUMNS

UPDATED_ON_CONFLICT = ("duration_seconds", "source_file")


def reduce_by_key(
    df: DataFrame,
    key: str = "trip_id",
    order_col: str = "source_file",
    last_col: str = "source_file",
    columns=None,
    keep_first_file: str | None = None,
    dealt_by: tuple[str, ...] = (),
) -> DataFrame:
    """One row per key: columns of the first row by ``order_col``; ``last_col`` is the greatest.

    ``order_col`` may differ from ``last_col`` when the input carries both the
    first and last file of earlier merges (see the trip stream). ``dealt_by`` names columns that
    follow from the key and by which ``df`` is partitioned: its rows then stay where they are.
    """
    columns = list(columns or RAW_TRIP_COLUMNS)
    values = [c for c in columns if c not in (key, last_col, *(["started_at"] if key == "trip_id" else []))]
    picked = F.min(F.struct(F.col(order_col).alias("__order"), *[F.col(c) for c in values])).alias("__first")
    aggs = [picked, F.max(last_col).alias("__last")]
    if keep_first_file:
        aggs.append(F.min(order_col).alias(keep_first_file))
    # started_at is part of a trip's id: as a key it changes no group, and filters on it run before the grouping.
    keys = [key, "started_at"] if key == "trip_id" else [key]
    out = df.groupBy(*keys, *dealt_by).agg(*aggs)
    select = []
    for c in columns:
        if c in keys:
            select.append(F.col(c))
        elif c == last_col:
            select.append(F.col("__last").alias(last_col))
        else:
            select.append(F.col(f"__first.{c}").alias(c))
    if keep_first_file:
        select.append(F.col(keep_first_file))
    return out.select(*select)


def merge_in_load_order(target: DataFrame | None, batch: DataFrame, key: str = "trip_id") -> DataFrame:
    """Upsert a reduced batch into the target: conflicts update two columns only."""
    batch = reduce_by_key(batch, key=key)
    if target is None:
        return batch
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in RAW_TRIP_COLUMNS])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in RAW_TRIP_COLUMNS])
    joined = t.join(b, F.col(f"t_{key}") == F.col(f"b_{key}"), "full_outer")
    in_target = F.col(f"t_{key}").isNotNull()
    out = []
    for c in RAW_TRIP_COLUMNS:
        if c in UPDATED_ON_CONFLICT:
            out.append(F.when(F.col(f"b_{key}").isNotNull(), F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(in_target, F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
    return joined.select(*out)


def load_counts(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows read per source file, before any deduplication."""
    return df.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows_read"))
