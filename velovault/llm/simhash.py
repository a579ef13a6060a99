"""Near-duplicate documents by SimHash, with covering masks that miss no close pair.

Every document gets a 64-bit fingerprint. To find all pairs at up to ``radius``
differing bits, each bit position is given a vector of ``radius + 1`` bits, and
every non-zero vector ``v`` defines a table whose mask keeps the positions with
an odd product with ``v``. The vectors of ``radius`` positions can't span the
whole space, so for any such pair some mask leaves out all the bits that differ,
and the pair meets in that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.llm.components import components
from velovault.llm.shared import stored

#: Members of one bucket that are compared within one task; larger buckets are dealt out in blocks.
BLOCK = 20_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: per bit, whether over half of its shingles' hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, last)], ">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id``, ``bits``: the fingerprint of each row's whole text as a signed long; nulls count as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        of_batches, "id long, bits long"
    )


def covering_masks(radius: int) -> list[int]:
    """The 2**(radius + 1) - 1 masks, as signed 64-bit integers."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(64)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(bits: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever is connected at up to ``radius`` bits: each member once, from the one that found it."""
    left, found = np.arange(1, len(bits)), [0]
    while len(left):
        if not found:
            found, left = [int(left[0])], left[1:]
            continue
        at = found.pop()
        near = np.bitwise_count(bits[left] ^ bits[at]) <= radius
        if near.any():
            yield at, left[near]
            found += left[near].tolist()
            left = left[~near]


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of rows (bucket, bits, id) that come sorted by bucket."""
    kept: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        key, bits, ids = rows[0], rows[1].view(np.uint64), rows[2]
        cut = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        size = np.diff(cut)
        two = cut[:-1][size == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= radius]
        a, b = [ids[two]], [ids[two + 1]]
        for first, many in zip(cut[:-1][size > 2].tolist(), size[size > 2].tolist()):
            own = ids[first : first + many]
            for at, near in _forest(bits[first : first + many], radius):
                a.append(np.full(len(near), own[at]))
                b.append(own[near])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if not rows.shape[1]:
            continue
        new = np.flatnonzero(rows[0] != (kept[-1][0, -1] if kept else rows[0, 0]))
        if len(new):  # all buckets but the last are whole
            start = np.flatnonzero(rows[0] == rows[0, -1])[0]
            done = np.concatenate([*kept, rows[:, :start]], axis=1)
            if done.shape[1]:
                yield links(done)
            kept = [rows[:, start:]]
        else:
            kept.append(rows)
    if kept:
        yield links(np.concatenate(kept, axis=1))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``a``, ``b``: links between rows of ``prints`` (``id``, distinct ``bits``) that connect all pairs within ``radius`` bits.

    A bucket of more than ``BLOCK`` fingerprints is dealt out in blocks, and every
    two of its blocks meet in a task of their own.
    """
    tables = F.array(*[F.lit(m) for m in covering_masks(radius)])
    rows = prints.select("id", "bits", F.posexplode(tables).alias("table", "mask")).select(
        F.xxhash64("table", F.col("bits").bitwiseAND(F.col("mask"))).alias("bucket"), "bits", "id"
    )
    large = rows.groupBy("bucket").count().where(F.col("count") > BLOCK)
    large = stored(large.select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-buckets")
    if not large.isEmpty():
        own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
        rows = (
            rows.join(large, "bucket", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "bits", "id")
        )
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: _linked(batches, radius), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``id``, ``bits``, ``component``: each row's fingerprint and the smallest id reachable over near pairs.

    Rows whose fingerprints differ in at most ``radius`` bits are linked. Texts
    without words, nulls among them, have fingerprint zero and are linked like
    any others. Every row stays, repeated ones too; a row without an id gets the
    component of its fingerprint. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    each = stored(prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    reached = components(near_links(each.where("id IS NOT NULL"), radius))
    named = each.join(reached, each.id == reached.node, "left").select("bits", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "bits").select("id", "bits", "component")


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Columns and texts stay as they are. Rows without an id stay too, as nothing
    tells them apart; rows that share the smallest id all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    gone = found.where(F.col("id") > F.col("component")).select(F.col("id").alias("_gone")).distinct()
    return docs.join(gone, F.col(id_col).cast("long") == F.col("_gone"), "left_anti")
