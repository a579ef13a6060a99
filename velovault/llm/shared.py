"""Helpers the operators share: stored intermediate results and text as byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velovault.session import new_work_dir

#: Bytes of text handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 1 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so that a lost executor costs a reread and not a rerun,
    and so that a result used twice is computed once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a string column in slices of whole texts.

    Yields ``(first, last, data, ends)``: rows ``first`` to ``last`` (exclusive),
    their bytes one after another, and each row's start with the end of the last
    one behind them. A null counts as an empty text.
    """
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    rows = len(texts)
    if not rows:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + rows + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, last, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``starts``, one range after another."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHash:
    """Hashes of any substrings of one byte array, each from two looked-up sums.

    Every byte stands for a random 64-bit number; a substring's hash is the sum
    of them times powers of an odd base, modulo 2**64.
    """

    _BASE = 0x9E3779B97F4A7C15
    _CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            size = max(len(data) + 1, SLICE_BYTES + 1)
            PrefixHash._powers = self._row(self._BASE, size)
            PrefixHash._inverse = self._row(pow(self._BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._CODES[data] * self._powers[: len(data)], out=self.sums[1:])

    @staticmethod
    def _row(base: int, size: int) -> np.ndarray:
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._inverse[starts])

    def grams(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes."""
        count = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:count]) * self._inverse[:count])
