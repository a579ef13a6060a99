"""Top-k per group that scales past a hot group.

``top_k_per_group`` ranks in two phases: each group is first split into
``salts`` sub-groups by a hash of the row, each keeps its own top ``k``, and
only those survivors are ranked per group. The global top ``k`` of a group
is always among the survivors, so the result is exact, while no task holds
more than one sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, tie_cols: list[str], salts: int = 32
) -> DataFrame:
    """Rows ranked 1..k per group by ``order``; adds an int ``rank`` column.

    ``order`` must be a total order (include tie-breakers); ``tie_cols`` are
    hashed to spread a group over ``salts`` sub-groups.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*tie_cols), F.lit(salts)))
    w_local = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    local = salted.withColumn("__r", F.row_number().over(w_local)).where(F.col("__r") <= k).drop("__r", "__salt")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
