"""Whitening of vectors with an eigendecomposition that grows row by row.

Every task keeps the spectrum of what it has read: each new vector moves the mean and
adds one centred rank-one term, whose effect on the eigenvalues follows from the
secular equation. Terms without effect and equal eigenvalues are deflated first. The
tasks' spectra are combined in a tree, each joining another by successive rank-one
terms of its own components. Rayleigh-Ritz steps over all vectors then take out the
rounding errors of the many updates, and measure how white the result is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velovault.llm.shared import stored
from velovault.llm.vector_shards import matrix

#: Spectra that one task joins.
_JOINED = 16
#: Shares of the total variance below this are rounding errors.
_NOTHING = 1e-12
_STATE = "part long, n long, sums array<long>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``1 + sum(weights / (poles - x)) = 0`` for positive weights and rising, distinct poles.

    Root ``j`` lies between pole ``j`` and the next, the last one within the sum of the weights
    behind the last pole. Returns the roots, and row by row ``poles - root``, which keeps
    its precision because each root is sought as a distance from the nearer pole.
    """
    size = len(poles)
    every = np.arange(size)
    width = np.append(np.diff(poles), weights.sum())
    apart = poles - poles[:, None]
    right = 1 + (weights / (apart - width[:, None] / 2)).sum(axis=1) < 0
    right[-1] = False
    origin = every + right
    apart = poles - poles[origin][:, None]
    low, high = np.where(right, -width / 2, 0.0), np.where(right, 0.0, width / 2)
    high[-1] = width[-1]
    x = (low + high) / 2
    left_pole = apart[every, every]
    right_pole = apart[every, np.minimum(every + 1, size - 1)]
    lower = np.tri(size)
    for _ in range(60):
        inverse = 1 / (apart - x[:, None])
        f = 1 + inverse @ weights
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        inverse *= inverse
        slope = inverse @ weights
        before = (inverse * lower) @ weights
        # The step to the root of a function with the same poles on both sides, value and slopes.
        a, b = left_pole - x, right_pole - x
        c = f - a * before - b * (slope - before)
        p = (a + b) * f - a * b * slope
        q = np.sqrt(np.maximum(p * p - 4 * a * b * f * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p > 0, 2 * a * b * f / (p + q), (p - q) / (2 * c))
            step[-1] = a[-1] + a[-1] ** 2 * slope[-1] / (f[-1] - a[-1] * slope[-1])
        new = x + step
        inside = (new >= low) & (new <= high) & (new != 0)
        new = np.where(inside, new, (low + high) / 2)
        # Steps square the error, so the one after a small step would change nothing.
        small = np.abs(new - x) <= 1e-9 * np.abs(new)
        x = new
        if small.all():
            break
    return poles[origin] + x, apart - x[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors after ``change`` times its transpose is added."""
    z = vectors.T @ change
    tiny = 8 * np.finfo(float).eps * max(values[-1], z @ z)
    if not tiny:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    # A reflection turns equal eigenvalues so that one of them takes the whole change.
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(values) > tiny, [True]]))
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last - first > 1:
            part = z[first:last].copy()
            length = np.linalg.norm(part)
            mirror = part.copy()
            mirror[-1] += math.copysign(length, part[-1])
            if mirror @ mirror > 0:
                own = vectors[:, first:last]
                vectors[:, first:last] = own - np.outer(own @ mirror, mirror) * (2 / (mirror @ mirror))
                z[first:last] = 0
                z[last - 1] = -math.copysign(length, part[-1])
    moved = z * z > tiny * np.finfo(float).eps
    if moved.any():
        poles = values[moved]
        roots, apart = secular_roots(poles, z[moved] ** 2)
        # The change that has exactly these roots: its eigenvectors are orthogonal to full precision.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1.0)
        exact = np.sqrt(np.abs(np.prod(apart / between, axis=0))) * np.sign(z[moved])
        turn = exact[:, None] / apart.T
        vectors[:, moved] = vectors[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
        values[moved] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, sums and the eigendecomposition of the centred scatter of some whole-number vectors."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        if self.n:
            change = (x - self.sums / self.n) * math.sqrt(self.n / (self.n + 1))
            self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.sums = self.n + 1, self.sums + x

    def join(self, other: Spectrum) -> None:
        """Take in another spectrum: each of its components is one rank-one term, and the means' distance is one more."""
        if self.n and other.n:
            apart = (self.sums / self.n - other.sums / other.n) * math.sqrt(self.n * other.n / (self.n + other.n))
            for change in [*(other.vectors * np.sqrt(np.maximum(other.values, 0))).T, apart]:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        elif other.n:
            self.values, self.vectors = other.values, other.vectors
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    def row(self, part: int) -> dict:
        return {"part": part, "n": self.n, "sums": self.sums.tolist(), "values": self.values.tolist(), "vectors": self.vectors.ravel().tolist()}

    @classmethod
    def of_row(cls, row: dict) -> Spectrum:
        size = len(row["sums"])
        return cls(row["n"], np.array(row["sums"], np.int64), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))


def _arrow_type(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def grown_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows of ``x``, lists of ``size`` whole numbers, grown in every task and joined in a tree."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            for x in matrix(pa.chunked_array([batch.column(0)])):
                own.add(x)
        if own.n:
            yield pa.RecordBatch.from_pylist([own.row(int(own.sums[0]) & 0xFFFFFF)], _arrow_type(_STATE))

    def join(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = Spectrum.of_row(rows[0])
        for row in rows[1:]:
            own.join(Spectrum.of_row(row))
        return pa.Table.from_pylist([own.row(rows[0]["part"])], _arrow_type(_STATE))

    states = stored(vectors.select("x").mapInArrow(grow, _STATE), "spectra")
    count = states.count()
    while count > 1:
        count = math.ceil(count / _JOINED)
        dealt = states.withColumn("part", F.pmod(F.xxhash64("part", "n", "sums"), F.lit(count)))
        states = stored(dealt.groupBy("part").applyInArrow(join, _STATE), "spectra")
        count = min(count, states.count())
    row = states.first()
    return Spectrum.of_row(row.asDict()) if row else Spectrum.empty(size)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n`` from whole numbers: rounded once, by the division."""
    if n * max(int(np.abs(x).max(initial=0)), 1) < 2**62:
        return (n * x - sums) / n
    return x - sums / n


def projected_covariance(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all rows of ``x`` in the directions that the columns of ``basis`` give."""
    width = basis.shape[1]
    upper = np.triu_indices(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            there = _centred(matrix(pa.chunked_array([batch.column(0)])), n, sums) @ basis
            total += there.T @ there
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], ["i", "j", "value"])

    out = np.zeros((width, width))
    for i, j, value in vectors.select("x").mapInArrow(add_up, "i long, j long, value double").groupBy("i", "j").sum("value").collect():
        out[i, j] = out[j, i] = value / n
    return out


def whiten(
    rows: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row for each vector and component, numbered by falling variance.

    Vectors are rounded down to whole multiples of ``1 / scale``, and all results refer to those
    multiples. Repeated vectors count once in the covariance, so that copies don't bend it.

    - ``whitened``: the vector's centred projection on the component, over its standard deviation
    - ``explained``: the component's share of the total variance
    - ``deviation``: the squared distance from the mean times ``n`` squared, a whole number, null beyond 64 bits
    - ``n``: different vectors; ``identity_error``: how far the whitened covariance is from the identity, at most

    Left out are vectors that are null, empty or hold null or non-finite entries, and those
    whose length isn't the most common one (of equally common ones the greatest). Rows that share an id, or have
    none, stay. Components without variance have null in ``whitened``. An empty table gives no rows. The
    work for each different vector grows with the third power of its length.
    """
    spark = rows.sparkSession
    entries = F.col("vector")
    whole = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size(entries) > 0) & F.forall(entries, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    )
    size = whole.groupBy(F.size("vector").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    columns = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if size is None:
        return spark.createDataFrame([], columns)
    exact = whole.where(F.size("vector") == size).select("id", F.transform("vector", lambda v: F.floor(v * scale).cast("long")).alias("x"))
    different = stored(exact.select("x").distinct(), "different-vectors")

    grown = grown_spectrum(different, size)
    n, sums = grown.n, grown.sums
    basis = grown.vectors[:, ::-1]
    # The second step starts from nearly exact components: what it measures tells how exact they are.
    for _ in range(2):
        covariance = projected_covariance(different, n, sums, basis)
        values, turn = np.linalg.eigh(covariance)
        values, turn = values[::-1], turn[:, ::-1]
        measured, used = covariance, basis
        basis = np.linalg.qr(basis @ turn)[0]
    total = float(np.trace(measured))
    kept = min(components, size)
    spread = np.diag(measured)[:kept]
    real = spread > _NOTHING * total
    used = used[:, :kept] * np.where(used[np.abs(used[:, :kept]).argmax(axis=0), np.arange(kept)] < 0, -1, 1)
    deviations = np.sqrt(np.where(real, spread, 1))
    white = (measured[:kept, :kept] / np.outer(deviations, deviations))[np.ix_(real, real)]
    error = float(np.abs(white - np.eye(len(white))).max(initial=0))
    explained = np.where(real, spread / (total or 1.0), 0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(pa.chunked_array([batch.column(1)]))
            there = _centred(x, n, sums) @ used / deviations
            if size * (n * int(np.abs(x).max()) + int(np.abs(sums).max())) ** 2 < 2**63:
                squares = ((n * x - sums) ** 2).sum(axis=1).tolist()
            else:
                squares = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
                squares = [s if s < 2**63 else None for s in squares]
            count = len(x) * kept
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(count, n)),
                    pa.array(squares, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), kept))),
                    pa.array(there.ravel(), mask=np.tile(~real, len(x))),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(count, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return exact.mapInArrow(project, columns)
