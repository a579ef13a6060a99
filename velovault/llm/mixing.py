"""Sources mixed to target weights by Poisson replication.

Each source has a repetition rate: its target share of the output over what it
holds. A document appears as often as a Poisson distribution with that mean says,
read off at a random number that only its id and the seed decide. So the expected
mix is exact, any document can be drawn again alone, and no counts are adjusted
afterwards. All copies are then dealt out in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velovault.llm.shared import stored


def even_number(*parts: Column) -> Column:
    """A number between 0 and 1 from a hash of the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def cumulated(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 and so on, for a mean of ``rate``.

    Logarithms keep large rates from vanishing. The list reaches twelve standard
    deviations past the mean; what lies beyond is less than one in 10**16.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("all"))

    def add(state: Column, i: Column) -> Column:
        log = F.when(i == 0, -rate).otherwise(state["log"] + F.log(rate) - F.log(i.cast("double")))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(state["all"], total).alias("all"))

    return F.aggregate(F.sequence(F.lit(0), most), start, add, lambda state: state["all"])


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str, size: Column, growth: float) -> DataFrame:
    """``source``, ``rate``: how often each document of a source should appear on average.

    The output is to measure ``growth`` times the input, and sources share it as
    their weights say. Sources without a positive weight or without content get 0.
    """
    held = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).cast("double").alias("held"))
    wanted = weights.groupBy("source").agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("weight"))
    both = held.join(wanted, held.source.eqNullSafe(wanted.source), "left").select(
        held.source, "held", F.when(F.col("held") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0).alias("weight")
    )
    all_held, all_weight = both.agg(F.sum("held"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(all_weight or 1.0) * F.lit(growth * (all_held or 0.0)) / F.col("held")
    return both.select("source", F.when(F.col("weight") > 0, rate).otherwise(0.0).alias("rate"))


def tempered_weights(docs: DataFrame, source_col: str, size: Column, power: float) -> DataFrame:
    """``source``, ``weight``: each source's size to a power; below 1 the small ones gain."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.sum(size).cast("double"), F.lit(power)).alias("weight"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    growth: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with each row repeated or left out as its source's weight asks, in random order.

    ``weights`` holds ``source`` and ``weight``; they need not add up to one. A
    null source is a source of its own. Shares are measured in ``size``, the
    number of rows by default. Rows that share an id are repeated alike; a null id
    counts as one id. An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, source_col, F.lit(1) if size is None else size, growth)
    # Read from a file, so that Spark knows how small the table is when it plans the join.
    tables = stored(rates.where("rate > 0").select("source", cumulated(F.col("rate")).alias("below")), "poisson-tables")
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    own_id, source = F.col(f"row.{id_col}"), F.col(f"row.{source_col}")
    chance = even_number(own_id, F.lit(seed))
    times = F.size(F.filter("below", lambda p: p < chance))
    counted = rows.join(tables, source.eqNullSafe(F.col("source"))).select("row", times.alias("times")).where("times > 0")
    copies = counted.select("row", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    mixed = copies.select("row", F.xxhash64(own_id, "copy", F.lit(seed + 1)).alias("place"))
    return mixed.repartition("place").sortWithinPartitions("place").select("row.*")
