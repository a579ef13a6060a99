"""Quality selection by importance resampling.

Words and word pairs are hashed to a fixed number of buckets. One distribution
over the buckets is fitted to texts known to be good, another to the whole
corpus; a document's weight is the product of their ratios. Such products grow with
a text's length, so each ratio is first divided by the one that parts good texts
from bad. Gumbel noise is added to the log weights, and the highest ``k`` are
selected: a draw without replacement in which likely texts come first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velovault.llm.shared import PrefixHash, byte_slices, mixed, stored

BUCKETS = 1 << 18
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def grams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and every pair of neighbouring words."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(~space & (edge[:-1] | np.concatenate([[True], space[:-1]])))
    end = np.flatnonzero(~space & (edge[1:] | np.concatenate([space[1:], [True]]))) + 1
    row = np.searchsorted(at, start, "right") - 1
    words = PrefixHash(data).of(start, end)
    same = row[1:] == row[:-1]
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[same]
    pairs[(words[1:] == words[:-1])[same]] = 0  # a word said twice is one event, whatever the word
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[1:][same]])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of a partition: of all texts, and of the good ones among them."""
    every, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        target = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last, data, at in byte_slices(batch.column(0)):
            bucket, row = grams(data, at)
            every += np.bincount(bucket, minlength=BUCKETS)
            good += np.bincount(bucket[target[first:last][row]], minlength=BUCKETS)
    held = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(every[held]), pa.array(good[held])], ["bucket", "every", "good"])


def fit_ratios(docs: DataFrame, good: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log ratio of every bucket: texts whose ``id`` is in ``good``, each once, to the whole corpus."""
    good = F.broadcast(good.select("id", F.lit(True).alias("good")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = texts.join(good, "id", "left").select("text", F.coalesce("good", F.lit(False)))
    counts = marked.mapInArrow(_counts, "bucket long, every long, good long").groupBy("bucket")
    table = counts.agg(F.sum("every").alias("every"), F.sum("good").alias("good")).toArrow()
    every, target = np.full(BUCKETS, 0.5), np.full(BUCKETS, 0.5)
    every[table["bucket"].to_numpy()] += table["every"].to_numpy()
    target[table["bucket"].to_numpy()] += table["good"].to_numpy()
    return np.log(target / target.sum()) - np.log(every / every.sum())


def _sample(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the ids, the same ones every time; every fourth, from the second on, is ``held_out``."""
    order = [F.xxhash64("id"), F.col("id")]
    chosen = ids.where("id IS NOT NULL").select("id").distinct().orderBy(*order).limit(most)
    return chosen.withColumn("held_out", F.row_number().over(Window.orderBy(*order)) % 4 == 2)


def weigh(docs: DataFrame, ratios: np.ndarray, text_col: str) -> DataFrame:
    """Each row as the struct ``row`` with its ``log_weight`` and ``n_grams``; a text without words has weight one."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, count = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for first, last, data, at in byte_slices(batch.column(1)):
                bucket, row = grams(data, at)
                weight[first:last] = np.bincount(row, ratios[bucket], last - first)
                count[first:last] = np.bincount(row, minlength=last - first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weight), pa.array(count)], ["row", "log_weight", "n_grams"])

    others = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    packed = docs.select(others, F.col(text_col).cast("string"))
    return packed.mapInArrow(of_batches, f"row {packed.schema['row'].dataType.simpleString()}, log_weight double, n_grams long")


def gumbel(name: str | Column, seed: int) -> Column:
    """Gumbel noise that depends on a column's value only."""
    even = (F.shiftrightunsigned(F.xxhash64(name, F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(-F.log(even))


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The value that best parts two samples: most of ``good`` at or above it, most of ``bad`` below."""
    if not len(good) or not len(bad):
        return -math.inf
    cuts = np.unique(np.concatenate([good, bad]))
    kept = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    dropped = np.searchsorted(np.sort(bad), cuts) / len(bad)
    at = int(np.argmax(kept + dropped))
    return float((cuts[at] + cuts[max(at - 1, 0)]) / 2)


def kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest value of the column ``value``, from histograms that close in on it."""
    low, high, total = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k > total or not total:
        return -math.inf
    if k < 1:
        return math.inf
    while True:
        if total <= 10_000 or low == high:
            return sorted((r.value for r in values.limit(10_000).collect()), reverse=True)[min(k, 10_000) - 1]
        part = F.least(F.floor((F.col("value") - low) / ((high - low) / 4096)), F.lit(4095))
        found = values.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r.part):
            if row.n >= k:
                break
            k -= row.n
        values, low, high, total = values.where(part == row.part), row.low, row.high, row.n


def select_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_labelled: int = 20_000,
    seed: int = 1,
) -> DataFrame:
    """The selected rows as the struct ``row``, with ``log_weight``, ``n_grams`` and the ``key`` they were ranked by.

    ``labels`` holds ``id`` and ``good`` (a boolean); at most ``most_labelled`` of
    either kind are used, chosen by hash, all other counts cover the whole corpus.
    The good ones are dealt into two parts: the ratios are fitted to one, and the
    other, whose own n-grams did not raise its weights, is parted from the bad ones.
    The weight per n-gram that does so best is the cut, and ``k`` is the number of
    documents that reach it. With no bad or fewer than two good labelled texts all
    rows stay. Texts without words, nulls among them, have weight one and stay.
    Repeated rows and rows without an id are judged like any others.
    """
    good, bad = (_sample(labels.where(kind).select("id"), most_labelled) for kind in ("good", "NOT good"))
    ratios = fit_ratios(docs, good.where("NOT held_out"), id_col, text_col)
    known = good.where("held_out").select("id", F.lit(True).alias("good")).unionAll(bad.select("id", F.lit(False).alias("good")))
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    share = F.col("log_weight") / F.greatest("n_grams", F.lit(1))
    judged = weigh(own, ratios, "text").where("n_grams > 0").select(F.col("row.good").alias("good"), share.alias("share")).toArrow()
    is_good, shares = (judged[c].to_numpy() for c in ("good", "share"))
    cut = best_cut(shares[is_good.astype(bool)], shares[~is_good.astype(bool)])

    above = F.col("log_weight") - F.col("n_grams") * F.lit(cut if math.isfinite(cut) else 0.0)
    key = above + gumbel(F.col(f"row.{id_col}"), seed)
    weighed = weigh(docs, ratios, text_col).withColumn("key", F.when(F.col("n_grams") > 0, key).otherwise(float("inf")))
    slim = docs.select(F.col(id_col), F.col(text_col))
    keys = weigh(slim, ratios, text_col).where("n_grams > 0").select(key.alias("value"), (share >= cut).alias("likely"))
    keys = stored(keys, "selection-keys")
    least = kth_largest(keys.select("value"), keys.where("likely").count())
    return weighed.where(F.col("key") >= least)
