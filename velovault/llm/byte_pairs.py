"""Byte-level BPE encoding and decoding with the ``tokenizers`` library over Arrow batches.

The library merges characters, so every byte stands as a character of its own:
printable ones as themselves, the others as those from U+0100 on. Merges follow from
a rank file: two neighbours may merge whenever the vocabulary holds what they make,
and the lowest rank merges first. Decoding looks ids up in a table of bytes, which
puts characters together again that tokens have split.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, models, pre_tokenizers

from velovault.llm.shared import byte_slices, ranges
from velovault.llm.token_lengths import SPLIT

#: Bytes of text encoded at once inside a task; a longer single text is encoded alone.
_BYTES = 1 << 22
#: Ids decoded at once; a longer single text is decoded alone.
_IDS = 1 << 19
#: Different strings that a worker remembers the ids of; beyond, it starts anew.
_REMEMBERED = 300_000


def byte_characters() -> list[str]:
    """The character that stands for each of the 256 bytes."""
    hidden = [b for b in range(256) if b == 32 or not chr(b).isprintable()]
    return [chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("the vocabulary lacks single bytes, so not every text could be encoded")
    return ranks


class Vocabulary:
    """Merges and bytes of the tokens that ``ranks`` lists.

    Each match of ``split`` is merged for itself.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        character = byte_characters()
        name = {token: "".join(character[b] for b in token) for token in ranks}
        merges = [
            (name[token[:i]], name[token[i:]])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.model = models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
        self.characters = dict(enumerate(character))
        self.split, self.plain_split = pre_tokenizers.Split(Regex(split), "isolated"), regex.compile(split)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.at = np.cumsum(self.sizes) - self.sizes
        self.known: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        """The ids of one word; matches of the split pattern are merged each for itself."""
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            # Python's patterns follow a newer Unicode than the library's, which matters beyond ASCII only.
            parts = self.plain_split.findall(word) if word.isascii() else [p for p, _ in self.split.pre_tokenize_str(word)]
            shown = [p.encode().decode("latin-1").translate(self.characters) for p in parts]
            ids = self.known[word] = [t.id for p in shown for t in self.model.tokenize(p)]
        return ids

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and first characters of all tokens, one text after another, and how many each text has.

        Each different word is encoded once.
        """
        start = words(data, at)
        ends = np.append(start, len(data)).astype(np.int32)
        every = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        found = [self.word(w) for w in every.dictionary.to_pylist()]
        many = np.fromiter(map(len, found), np.int64, len(found))
        word = every.indices.to_numpy()
        ids = np.fromiter(chain.from_iterable(found), np.int32)[ranges((np.cumsum(many) - many)[word], many[word])]
        counts = np.bincount(np.searchsorted(at, start, "right") - 1, many[word], len(at) - 1).astype(np.int64)
        # A byte that goes on with a character lies in the same one as the byte in front of it.
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        size = self.sizes[ids]
        starts = characters[np.cumsum(size) - size + 1] - 1 - np.repeat(characters[at[:-1]], counts)
        return ids, starts.astype(np.int32), counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, and where each begins and the last one ends."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.sizes) or not self.sizes[ids].all()):
            raise ValueError("an id stands for no token of the vocabulary")
        size = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
        return self.data[ranges(self.at[ids], size)], ends


@lru_cache(maxsize=1)
def _loaded(lines: bytes) -> Vocabulary:
    return Vocabulary(read_ranks(lines))


def words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the words of some texts start, each taking along the white space in front of it.

    No token crosses from a visible character to a space behind it, so words can be
    encoded apart. Behind characters that share their first byte with a rare kind of
    white space nothing is cut.
    """
    third, second, last = (np.concatenate([np.zeros(i, np.uint8), data[:-i]])[: len(data)] for i in (3, 2, 1))
    rare = (last >= 0x80) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    cut = (data == 32) & (last > 32) & ~rare
    cut[at[:-1][at[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to about ``most``."""
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def _rank_lines(df: DataFrame, rank_file: str | None):
    """The rank file, read on the driver and sent to all executors."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``ids``, ``starts``: the token ids of each row's whole text.

    ``starts`` gives the character in which each token begins; tokens that share a
    split character share its place. ``rank_file`` lists the vocabulary as base64
    tokens and ranks, by default the English one in the folder that
    ``TOKENIZER_DIR`` names. Special tokens have no meaning in a text. Null and empty
    texts have no ids; repeated rows and rows without an id stay.
    """
    lines = _rank_lines(docs, rank_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(lines.value)
        for batch in batches:
            for first, last, data, at in byte_slices(batch.column(1), _BYTES):
                ids, starts, counts = vocabulary.encode(data, at)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                columns = [batch.column(0)[first:last], *(pa.ListArray.from_arrays(ends, pa.array(v)) for v in (ids, starts))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "starts"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        of_batches, "id long, ids array<int>, starts array<int>"
    )


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``id``, ``ids`` and ``bytes``: what each row's ids stand for, exactly.

    Ids can be any part of a text's. Where such a part begins or ends within a
    character, ``bytes`` holds only some of the character's bytes; ``as_text`` shows
    them as U+FFFD. Null ids give null bytes. An id outside the vocabulary fails.
    """
    lines = _rank_lines(encoded, rank_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(lines.value)
        for batch in batches:
            counts = np.nan_to_num(batch.column(1).value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            for first, last in _slices(counts, _IDS):
                own = batch.slice(first, last - first)
                ids = own.column(1).flatten().to_numpy(zero_copy_only=False)
                data, at = vocabulary.decode(ids, counts[first:last])
                present = np.packbits(own.column(1).is_valid().to_numpy(zero_copy_only=False), bitorder="little")
                buffers = [pa.py_buffer(present), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.Array.from_buffers(pa.binary(), len(own), buffers)], ["id", "ids", "bytes"]
                )

    return encoded.select("id", "ids").mapInArrow(of_batches, "id long, ids array<int>, bytes binary")


def as_text(data: str | Column) -> Column:
    """Decoded bytes as text; bytes of a character that isn't whole become U+FFFD."""
    return F.make_valid_utf8((F.col(data) if isinstance(data, str) else data).cast("string"))
