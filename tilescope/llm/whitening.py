"""Whitening vectors along the leading directions of their covariance.

Entries are first rounded down to steps of 1/``STEPS``, which makes equal vectors
exactly comparable. Mean and covariance are taken over the distinct vectors, so a
vector that many rows repeat counts once.

1. Distinct vectors are written in a compact form. Two passes over them give the
   exact sums of the entries, and then the covariance of the centred entries; each
   task sends one small matrix.
2. ``leading_components`` takes the eigenvectors from that small matrix by spectrum
   slicing: the signs of an LDL^T factorisation of the shifted matrix count the
   eigenvalues above the shift, which isolates each leading one; Rayleigh quotient
   iteration then converges to it, and two more counts certify its number.
3. A third pass measures how far the covariance of the whitened vectors is from the
   identity, and every row is projected where it is read.

Rows whose vector is null, or holds a null, infinite or not-a-number entry, are left
out. Entries beyond 2^46 steps are held at that bound. Vectors of different length
are whitened separately. Directions without any variance give no component, so a
single distinct vector, an empty vector and an empty table give no rows. Repeated rows
and null ids are returned as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilescope.session import ensure_checkpoint_dir

STEPS = 64
COMPONENTS = 16
BOUND = 2.0 ** 46
#: Tasks that add up the sums of all others.
SUM_TASKS = 32
#: Share of the whole variance from which a direction counts as one.
LEAST_SHARE = 1e-11
#: The smallest diagonal pivot against the largest other entry, as in Bunch and Parlett's factorisation.
PIVOT = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: as many as an
    LDL^T factorisation of the shifted matrix has positive pivots."""
    rest = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        others = np.abs(np.triu(rest, 1))
        i, j = np.unravel_index(others.argmax(), others.shape)
        if diagonal.max() >= PIVOT * others[i, j]:
            pivots = [int(diagonal.argmax())]
            count += rest[pivots[0], pivots[0]] > 0
        else:
            pivots = [int(i), int(j)]  # such a block has one positive and one negative eigenvalue
            count += 1
        keep = np.delete(np.arange(len(rest)), pivots)
        side, block = rest[np.ix_(keep, pivots)], rest[np.ix_(pivots, pivots)]
        rest = rest[np.ix_(keep, keep)]
        if block.any():
            rest = rest - side @ np.linalg.solve(block, side.T)
    return int(count)


def leading_components(covariance: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit eigenvectors as
    columns. Equal eigenvalues get orthogonal vectors of their common space."""
    size, total = len(covariance), float(np.trace(covariance))
    values, vectors = np.zeros(0), np.zeros((size, 0))
    if not total > 0:
        return values, vectors
    scaled = covariance / total
    counts = {LEAST_SHARE: eigenvalues_above(scaled, LEAST_SHARE), 1.0 + 1e-9: 0}
    starts = np.random.default_rng(0).standard_normal((size, components))

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(scaled, shift)
        return counts[shift]

    def solved(shift: float, vector: np.ndarray) -> np.ndarray:
        """One step of inverse iteration, kept orthogonal to the vectors found so far."""
        try:
            vector = np.linalg.solve(scaled - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(scaled - (shift + 1e-15) * np.eye(size), vector)
        for _ in range(2):
            vector = vector - vectors @ (vectors.T @ vector)
        return vector / np.linalg.norm(vector)

    for k in range(1, min(components, counts[LEAST_SHARE]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= k)
            high = min(s for s, n in counts.items() if n < k)
            close = high - low < 1e-13
            if close or (counts[low] == k and counts[high] == k - 1 and high - low < 0.1 * low):
                shift, vector = (low + high) / 2, starts[:, k - 1]
                for _ in range(3):
                    vector = solved(shift, vector)
                for _ in range(8):
                    shift = float(vector @ scaled @ vector)
                    if close or np.linalg.norm(scaled @ vector - shift * vector) < 1e-15:
                        break
                    vector = solved(shift, vector)
                value, margin = float(vector @ scaled @ vector), 1e-12
                if close or (above(value - margin) >= k and above(value + margin) < k):
                    break
            above((low + high) / 2)
        values, vectors = np.append(values, value * total), np.column_stack([vectors, vector])
    return values, vectors


def _lattice(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a list column as whole steps, by length: their rows and entries."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(np.isfinite(lengths.astype(float)))
    lengths = lengths[rows].astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    for length in np.unique(lengths[lengths > 0]):
        chosen = lengths == length
        values = entries[starts[chosen][:, None] + np.arange(length)]
        finite = np.isfinite(values).all(axis=1)
        with np.errstate(over="ignore"):
            steps = np.clip(np.floor(values[finite] * STEPS), -BOUND, BOUND)
        yield rows[chosen][finite], steps.astype(np.int64)


def _packed(steps: np.ndarray) -> list[bytes]:
    """Each row in the narrowest integers that hold it, so equal rows have equal bytes."""
    largest = np.abs(steps).max(axis=1)
    width = np.select([largest < 2 ** 7, largest < 2 ** 15, largest < 2 ** 31], [1, 2, 4], 8)
    return [row.astype(f"<i{w}").tobytes() for row, w in zip(steps, width.tolist(), strict=True)]


def distinct_vectors(vectors: Column, rows: DataFrame) -> DataFrame:
    """Every distinct usable vector once: (length, steps binary)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, steps in _lattice(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(steps), steps.shape[1]), pa.int32()), pa.array(_packed(steps), pa.binary())],
                    ["length", "steps"])

    return rows.select(vectors.cast("array<double>")).mapInArrow(run, "length int, steps binary").distinct()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Batches of (length, steps) as matrices of one length each."""
    for batch in batches:
        lengths, packed = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        widths = np.array([len(p) for p in packed], np.int64) // np.maximum(lengths, 1)
        for length, width in {(int(a), int(b)) for a, b in zip(lengths, widths, strict=True)}:
            chosen = np.flatnonzero((lengths == length) & (widths == width))
            joined = b"".join(packed[i] for i in chosen)
            yield length, np.frombuffer(joined, f"<i{width}").reshape(-1, length).astype(np.int64)


def _summed(fit: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray], kind: type) -> dict[int, np.ndarray]:
    """By length, the sum over all distinct vectors of what ``measure`` (length, steps)
    returns. Each task hands on one sum, and a few tasks add these up."""
    def rows(totals: dict[int, np.ndarray], place: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([place] * len(totals), pa.int32()), pa.array(totals.keys(), pa.int32()),
             pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["place", "length", "total"])

    def add(totals: dict[int, np.ndarray], length: int, part: np.ndarray) -> None:
        totals[length] = totals[length] + part if length in totals else part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for length, steps in _unpacked(batches):
            add(totals, length, measure(length, steps).ravel())
        yield rows(totals, TaskContext.get().partitionId() % SUM_TASKS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, total in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                add(totals, length, np.frombuffer(total.as_py(), kind))
        yield rows(totals, 0)

    sums: dict[int, np.ndarray] = {}
    schema = "place int, length int, total binary"
    for _, length, total in fit.mapInArrow(run, schema).repartition("place").mapInArrow(merge, schema).collect():
        add(sums, length, np.frombuffer(total, kind))
    return sums


@dataclass
class Whitening:
    """How vectors of one length are whitened."""

    n: int  # distinct vectors
    sums: np.ndarray  # of each entry, in steps
    projection: np.ndarray  # eigenvectors over the roots of their eigenvalues
    explained: np.ndarray  # share of the whole variance
    identity_error: float = 0.0

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / self.n) @ self.projection

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """The sum of (n * entry - sum of the entry)^2 over the entries; null where it exceeds a long."""
        away = self.n * steps - self.sums
        size = ((float(self.n) * steps - self.sums) ** 2).sum(axis=1)
        return [d if s < 2.0 ** 63 else None for d, s in zip((away * away).sum(axis=1).tolist(), size, strict=True)]


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learns from the distinct vectors ``fit`` how to whiten each length."""
    sums = _summed(fit, lambda _, steps: np.append(steps.sum(axis=0), len(steps)), np.int64)
    means = {length: s[:-1] / s[-1] for length, s in sums.items()}

    def products(length: int, steps: np.ndarray) -> np.ndarray:
        centred = steps - means[length]
        return centred.T @ centred

    models = {}
    for length, cells in _summed(fit, products, float).items():
        n = int(sums[length][-1])
        covariance = cells.reshape(length, length) / n
        covariance = (covariance + covariance.T) / 2
        values, vectors = leading_components(covariance, components)
        if len(values):
            models[length] = Whitening(n, sums[length][:-1], vectors / np.sqrt(values), values / np.trace(covariance))

    def whitened(length: int, steps: np.ndarray) -> np.ndarray:
        if length not in models:
            return np.zeros(0)
        points = models[length].apply(steps)
        return np.vstack([points.T @ points, points.sum(axis=0)])

    for length, cells in _summed(fit, whitened, float).items():
        if length not in models:
            continue
        model = models[length]
        cells = cells.reshape(-1, len(model.explained)) / model.n
        covariance = cells[:-1] - np.outer(cells[-1], cells[-1])
        model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return models


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``rows`` (vec_id, embedding) to one row for each vector and component: (vec_id,
    component, n, deviation, whitened, explained, identity_error)."""
    ensure_checkpoint_dir(rows.sparkSession)
    models = fit_whitening(distinct_vectors(F.col("embedding"), rows).checkpoint(), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, steps in _lattice(batch.column(1)):
                model = models.get(steps.shape[1])
                if model is None or not len(steps):
                    continue
                k = len(model.explained)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(places, k))),
                     pa.array(np.tile(np.arange(1, k + 1), len(steps)), pa.int32()),
                     pa.array(np.full(len(steps) * k, model.n)),
                     pa.array(model.deviations(steps), pa.int64()).take(pa.array(np.repeat(np.arange(len(steps)), k))),
                     pa.array(model.apply(steps).ravel()), pa.array(np.tile(model.explained, len(steps))),
                     pa.array(np.full(len(steps) * k, model.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, "
             "identity_error double")
