"""SentencePiece encoding and decoding in batches, by a Viterbi search in numpy.

Texts are cut into words before each run of spaces, which no piece crosses. Every
different word of a batch is segmented once: words of equal length advance
together, byte by byte; hashes of the substrings that end there are looked up
among the sorted hashes of all pieces, and the best sums leave back pointers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.llm.shared import PrefixHash, byte_slices, ranges

_MARK = "▁"  # how models write a space
#: Slots of the table that tells most substrings that are no pieces.
_SLOTS = 1 << 20
#: Segmented words that a worker remembers; beyond, it starts anew.
_REMEMBERED = 1_000_000
#: Words of one length that advance together.
_TOGETHER = 8_000
#: Pieces decoded at once; a longer single text is decoded alone.
_DECODED = 300_000


class Pieces:
    """A vocabulary as arrays: the bytes, score and hash of every piece.

    Spaces stay spaces, so that the mark in a text is a character like any other.
    Bytes that no piece covers are spelled out by the model's byte pieces.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        usable = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        texts = {i: model.id_to_piece(i).replace(_MARK, " ").encode() for i in usable}
        spelled = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(count) if model.is_byte(i)}
        if len(spelled) < 256:
            raise ValueError("the vocabulary has no piece for every byte, so not every text could be encoded")
        if any(b" " in t.lstrip(b" ") for t in texts.values()):
            raise ValueError("the vocabulary has pieces that go on after a space, so words can't be encoded alone")
        self.byte_ids = np.array([spelled[b] for b in range(256)], np.int32)
        whole = [texts.get(i, b"") for i in range(count)]
        for byte, i in spelled.items():
            whole[i] = bytes([byte])
        self.data = np.frombuffer(b"".join(whole), np.uint8)
        self.at = np.concatenate([[0], np.cumsum([len(t) for t in whole])])
        self.longest = max(map(len, texts.values()))
        scores = np.array([model.get_score(i) for i in usable])
        if (scores == np.round(scores)).all():  # merge ranks: take a piece to be as likely as its rank suggests
            scores = -np.log(100 - scores)
        ids = np.array(usable, np.int32)
        keys = PrefixHash(self.data).of(self.at[ids], self.at[ids + 1])
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], ids[order], scores[order]
        self.spelling = float(scores.min() - 10)
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[keys % np.uint64(_SLOTS)] = True
        self.alone = np.ones(256, bool)
        self.alone[np.frombuffer(b"".join(t for t in texts.values() if len(t) > 1), np.uint8)] = False
        self._forget()

    def _forget(self) -> None:
        self.words, self.begin, self.many = np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)
        self.memory = np.empty(0, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places among the sorted keys, -1 for what is no piece."""
        out = np.full(hashes.shape, -1, np.int64)
        maybe = np.nonzero(self.slots[hashes % np.uint64(_SLOTS)])
        asked = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == asked, at, -1)
        return out

    def segment(self, data: np.ndarray, sums: PrefixHash, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentation of words of one size, one after another, and how many each has."""
        words = len(start)
        best = np.full((words, size + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((words, size + 1), np.int32)
        used = np.zeros((words, size + 1), np.int32)
        every = np.arange(words)
        for end in range(1, size + 1):
            first = max(0, end - self.longest)
            begin = start[:, None] + np.arange(first, end)
            piece = self.find(sums.of(begin, (start + end)[:, None]))
            total = best[:, first:end] + np.where(piece >= 0, self.scores[piece], -np.inf)
            choice = total.argmax(axis=1)
            spelled = best[:, end - 1] + self.spelling
            known = total[every, choice] >= spelled
            best[:, end] = np.where(known, total[every, choice], spelled)
            back[:, end] = np.where(known, first + choice, end - 1)
            used[:, end] = np.where(known, self.ids[piece[every, choice]], self.byte_ids[data[start + end - 1]])
        found = np.zeros((words, size), np.int32)
        ends = np.zeros((words, size), bool)
        here = np.full(words, size)
        left = every
        while len(left):
            found[left, here[left] - 1] = used[left, here[left]]
            ends[left, here[left] - 1] = True
            here[left] = back[left, here[left]]
            left = left[here[left] > 0]
        return found[ends], ends.sum(axis=1)

    def learn(self, data: np.ndarray, sums: PrefixHash, words: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Segment words given by hash and place, and remember their pieces."""
        order = np.argsort(size, kind="stable")
        bounds = np.flatnonzero(np.concatenate([[True], np.diff(size[order]) > 0, [True]]))
        ids, many = [self.memory], []
        for i, j in zip(bounds[:-1], bounds[1:]):
            for k in range(i, j, _TOGETHER):
                found, counts = self.segment(data, sums, start[order[k : min(j, k + _TOGETHER)]], int(size[order[i]]))
                ids.append(found)
                many.append(counts)
        many = np.concatenate(many)
        begin = len(self.memory) + np.cumsum(many) - many
        self.memory = np.concatenate(ids)
        sort = np.argsort(words[order])
        at = np.searchsorted(self.words, words[order][sort])
        self.words = np.insert(self.words, at, words[order][sort])
        self.begin, self.many = np.insert(self.begin, at, begin[sort]), np.insert(self.many, at, many[sort])

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has; every text gets a space in front."""
        data = np.insert(data, at[:-1], 32)
        at = at + np.arange(len(at))
        space, alone = data == 32, self.alone[data]
        cut = (space & ~np.concatenate([[False], space[:-1]])) | alone | np.concatenate([[False], alone[:-1]])
        cut[at[:-1]] = True
        start = np.flatnonzero(cut)
        size = np.diff(np.append(start, len(data)))
        sums = PrefixHash(data)
        words, first, place = np.unique(sums.of(start, start + size), return_index=True, return_inverse=True)
        if len(self.words) > _REMEMBERED:
            self._forget()
        at_word = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        new = first[self.words[at_word] != words] if len(self.words) else first
        if len(new):
            self.learn(data, sums, sums.of(start[new], start[new] + size[new]), start[new], size[new])
        known = np.searchsorted(self.words, words)[place]
        many = self.many[known]
        total = np.concatenate([[0], np.cumsum(many)])
        ids = self.memory[ranges(self.begin[known], many)]
        return ids, np.diff(total[np.searchsorted(start, np.append(at[:-1], len(data)))])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the texts, without the space in front, and where each begins and the last one ends."""
        size = np.diff(self.at)[ids]
        data = self.data[ranges(self.at[ids], size)]
        at = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
        return np.delete(data, at[:-1][counts > 0]), at - np.concatenate([[0], np.cumsum(counts > 0)])


def _vocabulary(df: DataFrame, model_file: str | None):
    """The pieces, read on the driver and sent to all executors."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return df.sparkSession.sparkContext.broadcast(Pieces(path))


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``pieces``: the piece ids of each row's whole text.

    ``model_file`` is a SentencePiece model with byte pieces, by default the one in
    the folder that ``TOKENIZER_DIR`` names. A word gets the pieces with the highest
    sum of log probabilities, which is how unigram models segment. A BPE model has
    merge ranks instead; they are taken as ranks of frequency, and its own merges may
    part some words elsewhere. ``decode_texts`` gives back exactly the
    text. A null text has null pieces, an empty one a single space piece; repeated
    rows and rows without an id stay.
    """
    pieces = _vocabulary(docs, model_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, at in byte_slices(batch.column(1)):
                ids, counts = pieces.value.encode(data, at)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(ids), mask=batch.column(1).slice(first, last - first).is_null()
                )
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), lists], ["id", "pieces"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        of_batches, "id long, pieces array<int>"
    )


def decode_texts(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` with a column ``text``: the texts that ``encode_texts`` was given."""
    pieces = _vocabulary(encoded, model_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.nan_to_num(batch.column(1).value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            part = np.cumsum(counts) // _DECODED
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                own = batch.slice(first, last - first)
                lists = own.column(1)
                data, at = pieces.value.decode(lists.flatten().to_numpy(), counts[first:last])
                present = np.packbits(lists.is_valid().to_numpy(zero_copy_only=False), bitorder="little")
                buffers = [pa.py_buffer(present), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)]
                texts = pa.Array.from_buffers(pa.string(), len(own), buffers)
                yield pa.RecordBatch.from_arrays([*own.columns, texts], ["id", "pieces", "text"])

    return encoded.select("id", "pieces").mapInArrow(of_batches, "id long, pieces array<int>, text string")
