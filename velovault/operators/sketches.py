"""Cheap one-pass estimates with stated error bounds.

- ``distinct_estimate``: HyperLogLog sketch per group (Apache DataSketches,
  built into Spark). Sketches merge map-side, so a hot group costs no more
  than a cold one.
- quantiles use Spark's ``percentile_approx`` (a mergeable rank-error
  summary) with an accuracy chosen from the allowed rank error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: Column, lg_config_k: int = 14) -> Column:
    """HLL distinct-count estimate (relative standard error about 0.8% at k=14)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_quantiles(col: Column, probs: list[float], rank_error: float) -> Column:
    """Array of approximate quantiles with rank error at most ``rank_error * n``."""
    accuracy = int(max(100, round(10.0 / rank_error)))
    return F.percentile_approx(col, probs, accuracy)
