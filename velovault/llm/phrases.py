"""Phrases whose words stand together more often than chance, by vertically partitioned suffix trees.

All counts come from truncated suffixes: the words from each place on, up to the
longest phrase, the end of the piece or a pair of words too rare for any phrase. Their
first words deal them out to groups that fit a task each, and every group sorts its
own suffixes. Equal beginnings then lie together and are the nodes of a suffix tree
that ends at the longest phrase; a node's total is how often its phrase occurs.

Counts of word pairs decide the partition. A suffix belongs to its shortest prefix
whose last two words meet less often than the memory budget, so no prefix exceeds the
budget. A phrase of more frequent pairs alone is spread over groups, and its partial
totals are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velovault.llm.shared import byte_slices, mixed, stored

#: Bits of the tables that tell words and pairs too rare for a phrase; powers of two.
_WORD_BITS, _PAIR_BITS = 1 << 26, 1 << 28
#: Bytes of text handled at once inside a task.
_BYTES = 1 << 22
#: What bytes are: 0 parts of words, 1 between words, 2 between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class _Words:
    """The words of some texts in order, with a 64-bit key for each language and word.

    ``together[i]`` tells that word ``i + 1`` follows word ``i`` in the same piece.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, langs: pa.Array, seed: int):
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        kind = _KIND[data]
        inside = kind == 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[at[:-1][at[:-1] < len(data)]] = True
        first &= inside
        start = np.flatnonzero(first)
        before = np.concatenate([[0], np.cumsum(inside)])
        ends = np.append(before[start], before[-1]).astype(np.int32)
        every = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
        self.kinds = every.dictionary_encode()
        self.text = np.searchsorted(at, start, "right") - 1
        breaks = np.cumsum(kind == 2)[start] if len(start) else start
        self.together = np.zeros(len(start), bool)
        self.together[:-1] = (np.diff(self.text) == 0) & (np.diff(breaks) == 0)
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[self.text]
        self.place = self.kinds.indices.to_numpy()
        own = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.kinds.dictionary.to_pylist()], np.uint64)
        lang = np.array([xxhash.xxh64_intdigest(w, seed + 1) for w in self.langs], np.uint64)
        # Zero stands for the end of a suffix.
        self.keys = np.maximum(mixed(own[self.place] + lang[self.lang]), np.uint64(1))


def _slices(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[_Words]:
    for batch in batches:
        for first, last, data, at in byte_slices(batch.column(1), _BYTES):
            yield _Words(data, at, batch.column(0).slice(first, last - first), seed)


def _word_counts(texts: DataFrame, seed: int, least: int) -> DataFrame:
    """Counts in every batch, put together by ``_by_key``; a null word counts all words of its language."""

    def count(batches):
        for own in _slices(batches, seed):
            pairs = own.lang.astype(np.int64) * len(own.kinds.dictionary) + own.place
            _, where, f = np.unique(pairs, return_index=True, return_counts=True)
            lang = pa.array(own.langs, pa.string())
            words = own.kinds.dictionary.take(pa.array(own.place[where])).cast(pa.string())
            columns = [pa.array(own.keys[where].view(np.int64)), pa.array(f), lang.take(pa.array(own.lang[where])), words]
            yield pa.RecordBatch.from_arrays(columns, ["key", "f", "lang", "word"])
            total = pa.array(np.bincount(own.lang, minlength=len(lang)))
            keys = pa.array([xxhash.xxh64_intdigest(name, seed) >> 1 for name in own.langs], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, total, lang, pa.nulls(len(lang), pa.string())], ["key", "f", "lang", "word"])

    return _by_key(texts.mapInArrow(count, "key long, f long, lang string, word string"), least)


def _by_key(found: DataFrame, least: int) -> DataFrame:
    """Totals of the words that occur ``least`` times and of each language, with ``mixed`` where a key has several of them."""
    check = F.xxhash64("lang", "word")
    counted = found.groupBy("key").agg(
        F.sum("f").alias("f"), F.min(F.struct("lang", "word")).alias("w"), (F.min(check) != F.max(check)).alias("mixed")
    )
    return counted.where((F.col("f") >= least) | F.col("w.word").isNull()).select("key", "f", "w.*", "mixed")


def _bits(rows: DataFrame, size: int) -> np.ndarray:
    """``size`` bits, of which those are set that the last bits of some ``key`` in ``rows`` name."""
    bit = F.col("key").bitwiseAND(size - 1) + 1
    found = rows.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect()
    bits = np.zeros((size // 32768, 4096), np.uint8)
    for bucket, part in found:
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = keys & np.uint64(len(bits) * 8 - 1)
    return (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number below ``_PAIR_BITS`` for two words in this order; different pairs may share it."""
    return mixed(left + mixed(right)) & np.uint64(_PAIR_BITS - 1)


def _meeting(own: _Words, word_bits: np.ndarray) -> np.ndarray:
    """Places of the words that meet a next one, both of them frequent."""
    frequent = _is_set(word_bits, own.keys)
    return np.flatnonzero(own.together[:-1] & frequent[:-1] & frequent[1:])


def _pair_counts(texts: DataFrame, word_bits, seed: int, least: int) -> DataFrame:
    """``key``, ``f``: the numbers of the pairs that occur ``least`` times."""

    def count(batches):
        for own in _slices(batches, seed):
            here = _meeting(own, word_bits.value)
            pairs, f = np.unique(_pairs(own.keys[here], own.keys[here + 1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(f.astype(np.int32))], ["key", "f"])

    counted = texts.mapInArrow(count, "key int, f int").groupBy("key").agg(F.sum("f").alias("f"))
    return counted.where(F.col("f") >= least).select(F.col("key").cast("long"), "f")


def _suffixes(own: _Words, word_bits: np.ndarray, pair_bits: np.ndarray, longest: int) -> np.ndarray:
    """One row of ``longest`` keys, padded with zeros, for each place where a frequent pair begins."""
    here = _meeting(own, word_bits)
    here = here[_is_set(pair_bits, _pairs(own.keys[here], own.keys[here + 1]))]
    goes_on = np.zeros(len(own.keys), bool)
    goes_on[here] = True
    out = np.zeros((longest, len(here)), np.uint64)
    out[0] = own.keys[here]
    alive = np.ones(len(here), bool)
    for i in range(1, longest):
        # The last word never goes on, so nothing is alive behind it.
        alive &= goes_on[np.minimum(here + i - 1, len(goes_on) - 1)]
        out[i, alive] = own.keys[here[alive] + i]
    return out


def _groups(suffixes: np.ndarray, hot: np.ndarray, groups: int) -> np.ndarray:
    """The group of each suffix: that of its shortest prefix that ends in no hot pair."""
    prefix = mixed(suffixes[0])
    growing = np.ones(suffixes.shape[1], bool)
    for i in range(1, len(suffixes)):
        prefix = np.where(growing, mixed(prefix + suffixes[i]), prefix)
        growing &= np.isin(_pairs(suffixes[i - 1], suffixes[i]), hot)
    return prefix % np.uint64(groups)


def _merged(suffixes: np.ndarray, counts: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in ``order`` with equal neighbours merged, their totals, and where each came from."""
    suffixes, counts = suffixes[:, order], counts[order]
    new = np.ones(suffixes.shape[1], bool)
    new[1:] = (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return suffixes[:, first], np.add.reduceat(counts, first), order[first]


def phrase_counts(texts: DataFrame, words: DataFrame, seed: int, longest: int, least: int, budget: int) -> DataFrame:
    """``phrase``, ``f``: the phrases of 2 to ``longest`` words that occur ``least`` times, as lists of word keys.

    ``words`` are the words that occur so often. ``budget`` bounds the suffixes of a group.
    """
    context = texts.sparkSession.sparkContext
    word_bits = context.broadcast(_bits(words, _WORD_BITS))
    pairs = stored(_pair_counts(texts, word_bits, seed, least), "phrase-pairs")
    pair_bits = context.broadcast(_bits(pairs, _PAIR_BITS))
    groups = 1 + 2 * (pairs.agg(F.sum("f")).first()[0] or 0) // budget
    # At most one pair for every ``budget`` words of the corpus.
    hot = np.array([r.key for r in pairs.where(F.col("f") > budget).select("key").collect()], np.uint64)

    def deal(batches):
        for own in _slices(batches, seed):
            found = _suffixes(own, word_bits.value, pair_bits.value, longest)
            if not found.shape[1]:
                continue
            group = _groups(found, hot, groups)
            order = np.lexsort([*found[::-1], group])
            found, counts, origin = _merged(found, np.ones(len(order), np.int64), order)
            group = group[origin]
            first = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0]))
            last = np.append(first[1:], len(group))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(group[first].astype(np.int64)),
                    pa.array([found[:, a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                ],
                ["part", "suffixes", "counts"],
            )

    def subtree(table: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(b.as_py(), np.uint64).reshape(longest, -1) for b in table["suffixes"]], axis=1)
        counts = np.concatenate([np.frombuffer(b.as_py(), np.int64) for b in table["counts"]])
        found, counts, _ = _merged(found, counts, np.lexsort(found[::-1]))
        phrases, totals = [], []
        new = np.zeros(found.shape[1], bool)
        new[0] = True
        spread = np.ones(found.shape[1], bool)
        for depth in range(longest):
            new[1:] |= found[depth, 1:] != found[depth, :-1]
            first = np.flatnonzero(new)
            if depth:
                spread &= np.isin(_pairs(found[depth - 1], found[depth]), hot)
                total = np.add.reduceat(counts, first)
                node = (found[depth, first] != 0) & ((total >= least) | spread[first])
                phrases += found[: depth + 1, first[node]].T.view(np.int64).tolist()
                totals += total[node].tolist()
        return pa.table({"phrase": pa.array(phrases, pa.list_(pa.int64())), "f": pa.array(totals, pa.int64())})

    dealt = texts.mapInArrow(deal, "part long, suffixes binary, counts binary")
    nodes = dealt.groupBy("part").applyInArrow(subtree, "phrase array<long>, f long")
    return nodes.groupBy("phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def collocations(
    docs: DataFrame,
    longest: int = 5,
    least: int = 100,
    top: int = 2000,
    covered: int = 100,
    budget: int = 1 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A to Z), parted at punctuation and line breaks, and then at
    spaces and tabs. A phrase has 2 to ``longest`` words of one piece and occurs ``a``
    times, at least ``least``. Cut in two, its parts occur ``l`` and ``r`` times; its score
    says how many thousandths of the count expected by chance, ``l * r / n`` among
    ``n`` words, it reaches at its weakest cut. Phrases within a longer one that has
    ``covered`` percent of their count are left out.

    Null texts count as empty and a null language as ``und``. Texts without words, and so
    empty tables, give no rows. Repeated rows count each time.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.col(text_col).cast("string").alias("text"))
    seed = 0
    while True:
        counted = stored(_word_counts(texts, seed, least), "phrase-words")
        if counted.where("mixed").isEmpty():
            break
        seed += 2  # two words share a key: give all words other keys
    words = counted.where("word IS NOT NULL").select("key", "f", "lang", "word")
    sizes = counted.where("word IS NULL").select("lang", F.col("f").alias("n"))
    phrases = stored(phrase_counts(texts, words, seed, longest, least, budget), "phrase-counts")

    size = F.size("phrase")
    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), m ->"
        " transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))"
    )
    longer = phrases.where(size > 2).select(F.explode(inner).alias("phrase"), F.col("f").alias("longer"))
    longer = longer.groupBy("phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, "phrase", "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered} * f"))

    parts = phrases.unionByName(words.select(F.array("key").alias("phrase"), "f"))
    cuts = kept.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("slice(phrase, 1, k)").alias("left"), F.expr("slice(phrase, k + 1, size(phrase))").alias("right"))
    cuts = cuts.join(parts.select(F.col("phrase").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(parts.select(F.col("phrase").alias("right"), F.col("f").alias("r")), "right")
    of_lang = words.join(sizes, "lang").select(F.col("key").alias("first"), "lang", "n")
    cuts = cuts.withColumn("first", F.col("phrase")[0]).join(of_lang, "first")
    exact = {c: F.col(c).cast("decimal(20,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (exact["a"] * exact["n"]), exact["l"] * exact["r"])
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("phrase", "lang", "a", "n").agg(weakest).select("phrase", "lang", "a", "n", "cut.*")

    # Ties stay until the words are there to order them.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    spelled = scored.select("*", F.posexplode("phrase").alias("i", "key")).join(words.select("key", "word"), "key")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ")
    columns = ["lang", "a", "l", "r", "n", "score"]
    spelled = spelled.groupBy("phrase", *columns).agg(text.alias("text")).drop("phrase").withColumnRenamed("text", "phrase")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = spelled.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", *[F.col(c).cast("long") for c in ("a", "l", "r", "n", "score")])
