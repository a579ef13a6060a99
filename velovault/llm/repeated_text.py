"""Bytes covered by long strings that occur earlier in the corpus, by prefix-free parsing.

1. A rolling hash runs over each text. In every string of ``length`` bytes the
   place with the least hash is its trigger. Strings that start one after another
   and have the same trigger form a phrase. Equal strings have equal triggers,
   wherever they stand, so texts that repeat are cut into the same phrases.
2. The parse lists all phrases in corpus order. A phrase seen before is repeated
   as a whole; a phrase whose trigger nobody else has is new as a whole.
3. What is left is the dictionary: different phrases around the same trigger,
   mostly at the edges of repeated passages. Its suffix array brings equal strings
   together, and the parse says which of them comes first.

The work after the first step follows the number of phrases, not of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velovault.llm.shared import PrefixHash, byte_slices, mixed, ranges, stored

#: Bytes under the rolling hash.
GRAM = 24
#: Phrases around one trigger that a task compares at once; for more common triggers every string is a phrase of its own.
GROUP = 20_000
#: Dictionary entries whose suffixes are sorted together.
PART = 4_000


def _phrases(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The parse of each text: trigger, phrase, id, first string and number of strings.

    Phrases that the same text already had are joined to longer ones, marked with
    a null phrase.
    """
    width = length - GRAM + 1
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, _, data, at in byte_slices(batch.column(1)):
            count = len(data) - length + 1
            if count < 1:
                continue
            sums = PrefixHash(data)
            hashes = sums.grams(GRAM)
            least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
            reach = 1
            while reach < width:
                step = min(reach, width - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            inside = np.zeros(count + 1, np.int32)
            sizes = np.diff(at)
            fits = sizes >= length
            np.add.at(inside, at[:-1][fits], 1)
            np.add.at(inside, at[1:][fits] - length + 1, -1)
            trigger[np.cumsum(inside[:-1]) == 0] = -1
            start = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
            end = np.append(start[1:], count)
            start, end = start[trigger[start] >= 0], end[trigger[start] >= 0]
            if not len(start):
                continue
            row = np.searchsorted(at, start, "right") - 1
            mark, phrase = hashes[trigger[start]], sums.of(start, end + length - 1)
            fresh = np.zeros(len(start), bool)
            fresh[np.unique(mixed(mark ^ mixed(phrase ^ mixed(row.astype(np.uint64)))), return_index=True)[1]] = True
            old = np.flatnonzero(~fresh)
            if len(old):  # neighbours become one
                head = np.concatenate([[True], (np.diff(old) > 1) | (start[old[1:]] != end[old[:-1]])])
                tail = np.append(np.flatnonzero(head)[1:], len(old)) - 1
                end[old[head]] = end[old[tail]]
                mark[old] = mixed(start[old].astype(np.uint64) ^ mixed(ids[first + row[old]].view(np.uint64)))
                fresh[old[head]] = True
            known = np.ones(len(start), bool)
            known[old] = False
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(mark[fresh].view(np.int64)),
                    pa.array(phrase[fresh].view(np.int64), mask=~known[fresh]),
                    pa.array(ids[first + row[fresh]]),
                    pa.array((start - at[row])[fresh].astype(np.int32)),
                    pa.array((end - start)[fresh].astype(np.int32)),
                ],
                ["trigger", "phrase", "id", "start", "strings"],
            )


def _entries(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Dictionary entries: the bytes of the phrases in question, cut out of their texts."""
    for batch in batches:
        asked = batch.column(2)
        for first, last, data, at in byte_slices(batch.column(1)):
            own = asked.slice(first, last - first)
            many = own.value_lengths().to_numpy()
            fields = own.flatten()
            trigger, start, strings, common = (c.to_numpy(zero_copy_only=False) for c in fields.flatten())
            ids = np.repeat(batch.column(0).to_numpy()[first:last], many)
            base = np.repeat(at[:-1], many)
            begin = start.astype(np.int64) + base
            # Places found in a longer text of the same id may lie behind the end of this one.
            inside = begin + strings + (length - 1) <= np.repeat(at[1:], many)
            trigger, strings, common, ids, base, begin = (c[inside] for c in (trigger, strings, common, ids, base, begin))
            split = np.where(common, strings, 1)
            size = np.where(common, 1, strings)
            begin = ranges(begin, split)
            size, ids, trigger = np.repeat(size, split), np.repeat(ids, split), np.repeat(trigger, split)
            common = np.repeat(common, split)
            if common.any():
                sums = PrefixHash(data)
                trigger = trigger.copy()
                trigger[common] = sums.of(begin[common], begin[common] + length).view(np.int64)
            place = begin - np.repeat(base, split)
            bytes_each = size + length - 1
            ends = np.concatenate([[0], np.cumsum(bytes_each)]).astype(np.int32)
            text = data[ranges(begin, bytes_each)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(trigger),
                    pa.array(ids),
                    pa.array(place.astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(text)]),
                ],
                ["trigger", "id", "start", "bytes"],
            )


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Equal numbers for equal strings of ``length`` bytes, in the order of the strings, by prefix doubling.

    The last ``length - 1`` places are ranked as if zeros followed.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    order = np.argsort(key, kind="stable")
    rank = np.empty(len(data), np.int64)
    known = 8

    def number(order: np.ndarray, new: np.ndarray, base: np.ndarray) -> None:
        """Give each place the position of the first that equals it, counted within all suffixes."""
        head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        rank[order] = base[head]

    number(order, np.concatenate([[True], np.diff(key[order]) != 0]), np.arange(len(data)))
    while known < length:
        step = min(known, length - known)
        tied = np.bincount(rank, minlength=len(data))[rank] > 1
        places = np.flatnonzero(tied)
        if not len(places):
            break
        after = np.where(places + step < len(data), rank[np.minimum(places + step, len(data) - 1)] + 1, 0)
        order = np.lexsort((after, rank[places]))
        own, after = rank[places][order], after[order]
        same = np.concatenate([[False], own[1:] == own[:-1]])
        group = np.maximum.accumulate(np.where(same, 0, np.arange(len(own))))
        number(places[order], ~same | np.concatenate([[True], after[1:] != after[:-1]]), own + np.arange(len(own)) - group)
        known += step
    return rank


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of strings that an earlier entry holds; entries come sorted by trigger, id and start.

    Of the last trigger of a batch, the entries with something new go on to the
    next one: few, or a single string for a common trigger.
    """
    kept: pa.Table | None = None
    for batch in (batch.slice(i, PART) for batch in batches for i in range(0, len(batch), PART)):
        entries = pa.Table.from_batches([batch])
        before = 0
        if kept is not None and kept["trigger"][0] == entries["trigger"][0]:
            before = len(kept)
            entries = pa.concat_tables([kept, entries]).combine_chunks()
        trigger, ids, start = (entries[c].to_numpy() for c in ("trigger", "id", "start"))
        own = entries["bytes"].combine_chunks()
        data = np.frombuffer(b"".join(own.to_pylist()), np.uint8)
        at = np.concatenate([[0], np.cumsum(pc.binary_length(own).to_numpy())]).astype(np.int64)
        rank = suffix_ranks(data, length)
        strings = np.diff(at) - length + 1
        places = ranges(at[:-1], strings)
        row = np.repeat(np.arange(len(ids)), strings)
        place = start[row] + places - at[row]
        order = np.argsort(rank[places], kind="stable")  # equal strings stay in corpus order
        ranked = rank[places][order]
        head = np.maximum.accumulate(np.where(np.concatenate([[True], ranked[1:] != ranked[:-1]]), np.arange(len(order)), 0))
        first = np.empty(len(order), np.int64)
        first[order] = order[head]
        again = (ids[row] != ids[row[first]]) | (place != place[first])
        new = np.bincount(row, weights=~again, minlength=len(ids)) > 0
        kept = entries.filter(pa.array(new & (trigger == trigger[-1])))
        kept = kept if len(kept) else None
        again &= row >= before
        edge = np.diff(np.concatenate([[0], again, [0]]).astype(np.int8))
        border = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        inner = border[border > 0]
        inner = inner[again[inner] & again[inner - 1]]
        begin = np.union1d(np.flatnonzero(edge == 1), inner)
        end = np.union1d(np.flatnonzero(edge == -1), inner)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids[row[begin]]),
                pa.array(place[begin].astype(np.int32)),
                pa.array((place[end - 1] + length).astype(np.int32)),
            ],
            ["id", "first", "last"],
        )


def _kept(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of its spans, or with those that cut a character at an end of a span."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
            text, spans = text.as_py() or b"", spans.values if spans.is_valid else ()
            if not len(spans):
                out.append((len(text), 0, 0, text))
                continue
            first, last = (np.minimum(c.to_numpy(), len(text)) for c in spans.flatten())
            order = np.argsort(first)
            first, last = first[order], np.maximum.accumulate(last[order])
            gap = np.flatnonzero(first[1:] > last[:-1])
            begins, ends = [0, *last[gap].tolist(), int(last[-1])], [int(first[0]), *first[gap + 1].tolist(), len(text)]
            if whole_characters:
                begins = [next(p for p in range(i, -1, -1) if p == len(text) or text[p] & 0xC0 != 0x80) for i in begins]
                ends = [next(p for p in range(j, len(text) + 1) if p == len(text) or text[p] & 0xC0 != 0x80) for j in ends]
            rest = b"".join(text[i:j] for i, j in zip(begins, ends))
            out.append((len(text), len(text) - len(rest), len(gap) + 1, rest))
        counts = zip(*out) if out else ([], [], [], [])
        columns = [pa.array(c, t) for c, t in zip(counts, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        others = [i for i, name in enumerate(batch.schema.names) if name not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in others), *columns],
            [*(batch.schema.names[i] for i in others), "n_bytes", "n_removed", "n_spans", "kept"],
        )


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``spans``: for each text with repeats, byte ranges that cover them; ``texts`` holds ``id`` and ``text``."""
    parse = texts.mapInArrow(
        lambda batches: _phrases(batches, length), "trigger long, phrase long, id long, start int, strings int"
    )
    around, alike = Window.partitionBy("trigger"), Window.partitionBy("trigger", "phrase").orderBy("id", "start")
    judged = (
        parse.withColumn("place", F.rank().over(alike))
        .withColumn("others", F.min("phrase").over(around) != F.max("phrase").over(around))
        .withColumn("common", F.count("*").over(around) > GROUP)
        .withColumn("again", F.col("phrase").isNull() | (F.col("place") > 1))
        .where("again OR others")
        .select("trigger", "id", "start", "strings", "again", "common")
    )
    judged = stored(judged, "phrases")
    asked = judged.where("NOT again").groupBy("id").agg(F.collect_list(F.struct("trigger", "start", "strings", "common")).alias("asked"))
    entries = texts.join(asked, "id").select("id", "text", "asked").mapInArrow(
        lambda batches: _entries(batches, length), "trigger long, id long, start int, bytes binary"
    )
    edges = (
        entries.repartition("trigger")
        .sortWithinPartitions("trigger", "id", "start")
        .mapInArrow(lambda batches: _repeats(batches, length), "id long, first int, last int")
    )
    whole = judged.where("again").select("id", F.col("start").alias("first"), F.expr(f"start + strings + {length - 1}").alias("last"))
    return whole.unionAll(edges).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 100,
    other_columns: bool = False,
    whole_characters: bool = False,
) -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``: each text without what stood earlier.

    A byte goes if any string of ``length`` bytes around it also starts earlier:
    in a row with a smaller id, or earlier in the same text. Strings are judged on
    the texts as given and never run from one text into the next. ``kept`` holds
    the remaining bytes, which may cut a character in two; with ``whole_characters``
    such characters stay. With ``other_columns`` the rest of the input row comes
    along as the struct ``row``.

    A null text counts as empty. Rows without an id keep their text and are not
    compared. Rows that share an id should hold the same text and then get the same
    result; of different texts under one id each loses what was found in any.
    """
    named = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        *([F.struct(*[F.col(c) for c in docs.columns if c != text_col]).alias("row")] if other_columns else []),
    )
    texts = named.select("id", "text").where("id IS NOT NULL")
    found = named.join(repeated_spans(texts, length), "id", "left")
    row = f"row {named.schema['row'].dataType.simpleString()}, " if other_columns else ""
    return found.mapInArrow(lambda batches: _kept(batches, whole_characters), f"id long, {row}n_bytes long, n_removed long, n_spans long, kept binary")
