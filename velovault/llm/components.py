"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.llm.shared import stored


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest one that the node knows.

    ``links`` holds each link once, as (high, low). With ``both_ways`` a node
    sees all its neighbours and moves the higher ones; otherwise it sees only
    the lower ones, moves those and itself.
    """
    if both_ways:
        seen = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = seen.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
        moved = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    else:
        least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        moved = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    out = moved.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    if not both_ways:
        out = out.unionAll(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return out.where("high > low").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of longs; direction, repeats, self-links and nulls
    don't matter. Returns ``node``, ``component``: one row for every node that is
    linked to another, none for an empty table. Each turn shortens all paths at
    once, so that the number of turns grows with the logarithm of the longest.
    """
    links = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")).unionAll(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        links = stored(_stars(_stars(links, both_ways=True), both_ways=False), "stars")
