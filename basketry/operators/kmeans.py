"""Many k-means fits at once over one table of household vectors.

Fits settle on a bounded sample first.  Then every round is one Spark job for all fits
that still move: tasks stream their rows and return counts and sums per cluster, and
only the means are kept on the driver.  Partial sums are split into multiples of two common
steps, so adding them is exact and equal input gives equal segments in whatever order tasks end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.household import HH
from basketry.session import checkpointed

TASK_ROWS = 20_000
START_ROWS = 5000
MOST_ROUNDS = 1000
FITS_AT_ONCE = 20
#: Up to so many tasks return their sums to the driver, unless those are large.
DIRECT_TASKS = 64
#: What is left of a partial sum after its coarse part is a multiple of so much of the coarse step.
FINE = 2.0 ** -40


@dataclass(frozen=True)
class FitTable:
    """Written household vectors: (household_key, x, samples).

    The features in ``x`` are packed as bytes, which reach Python much faster than arrays do.
    Rows are dealt to ``tasks`` partitions by key and sorted there; ``step`` is that of the coarse
    parts of sums.  Bit r of ``samples`` is set if a row is in the r-th resample.
    """

    rows: DataFrame
    n: int
    tasks: int
    step: float


@dataclass
class Fit:
    """One k-means fit; ``sample`` is the number of the resample it sees, None for all rows."""

    k: int
    start: int
    sample: int | None
    centers: np.ndarray
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0))
    squares: np.ndarray = field(default_factory=lambda: np.zeros(0))
    inertia: float = float("inf")
    numbers: np.ndarray | None = None


def fit_table(z: DataFrame, names: list[str], samples: list[DataFrame] = (), task_rows: int = TASK_ROWS) -> FitTable:
    """The standardised features, laid out for the fits.

    Features are rounded to nine places, below which the order of earlier sums would show.
    """
    rows = z.select(HH, F.array(*[F.col(n).cast("double") for n in names]).alias("x"))
    bits = None
    for run, sample in enumerate(samples):
        one = sample.select(HH, F.lit(1 << run).cast("long").alias("bit"))
        bits = one if bits is None else bits.unionByName(one)
    if bits is None:
        rows = rows.withColumn("samples", F.lit(0).cast("long"))
    else:
        rows = rows.join(bits.groupBy(HH).agg(F.bit_or("bit").alias("samples")), HH, "left").fillna(0, "samples")
    n = rows.count()
    tasks = -(-n // task_rows) or 1
    rows = checkpointed(rows.repartition(tasks, HH).sortWithinPartitions(HH).mapInArrow(
        _packed, f"{HH} {rows.schema[HH].dataType.simpleString()}, x binary, samples bigint"))
    # sums of features, products and distances stay well below this, where doubles hold all multiples of the step
    most = 32 * (n + _squares(rows)) + 1
    return FitTable(rows, n, tasks, 2.0 ** (np.ceil(np.log2(most)) - 52))


def _squares(rows: DataFrame) -> float:
    """The sum of all squared features of packed rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float(np.square(unpack(batch.column(0))).sum()) for batch in batches if batch.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.float64())], ["total"])

    return sum(row["total"] for row in rows.select("x").mapInArrow(run, "total double").collect())


def pack(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as bytes, one value each."""
    values = np.ascontiguousarray(values, float)
    ends = np.arange(len(values) + 1) * values[:1].nbytes
    return pa.Array.from_buffers(pa.binary(), len(values), [None, *map(pa.py_buffer, (ends.astype(np.int32), values))])


def unpack(column: pa.Array) -> np.ndarray:
    """The matrix whose rows were packed."""
    column = column.cast(pa.binary())
    first = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
    values = np.frombuffer(column.buffers()[2], np.uint8)[first:first + column.total_values_length]
    return values.view(float).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their features rounded to nine places and packed."""
    for batch in batches:
        if batch.num_rows:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = np.rint(x * 1e9) / 1e9 + 0.0
            yield pa.RecordBatch.from_arrays([batch.column(HH), pack(x), batch.column("samples")], [HH, "x", "samples"])


def vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, features and resample bits of a batch."""
    return batch.column(HH).to_numpy(), unpack(batch.column("x")), batch.column("samples").to_numpy()


def summed(table: FitTable, measure: Callable[[np.ndarray, np.ndarray], dict[int, np.ndarray]],
           direct_tasks: int = DIRECT_TASKS) -> dict[int, np.ndarray]:
    """The sums over all rows of what ``measure(x, samples)`` returns per number, added up exactly.

    With more than ``direct_tasks`` tasks, Spark adds up their sums before the driver gets them.
    """
    schema, step = "number int, total binary", table.step

    def split(total: np.ndarray) -> np.ndarray:
        """The coarse parts of sums, then what they leave: both add up without rounding."""
        coarse = np.rint(total / step) * step
        return np.concatenate([coarse, np.rint((total - coarse) / (step * FINE)) * (step * FINE)])

    def as_batch(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([v.tobytes() for v in totals.values()], pa.binary())],
            ["number", "total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                _, x, samples = vectors(batch)
                for number, values in measure(x, samples).items():
                    totals[number] = totals.get(number, 0) + values
        yield as_batch({number: split(total) for number, total in totals.items()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, values in zip(batch.column("number").to_pylist(), batch.column("total"), strict=True):
                totals[number] = totals.get(number, 0) + np.frombuffer(values.as_buffer())
        yield as_batch(totals)

    parts = table.rows.mapInArrow(run, schema)
    if table.tasks > direct_tasks:
        parts = parts.repartition("number").mapInArrow(add, schema)
    found: dict[int, np.ndarray] = {}
    for number, total in parts.collect():
        found[number] = found.get(number, 0) + np.frombuffer(total)
    return {number: np.add(*np.split(total, 2)) for number, total in found.items()}


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows to all centers."""
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ centers.T + (centers * centers).sum(axis=1), 0)


def drawn_rows(table: FitTable, seed: int, most: int = START_ROWS) -> np.ndarray:
    """Up to ``most`` households' vectors, those first by a hash of their key."""
    drawn = table.rows.orderBy(F.xxhash64(F.lit(seed), HH), HH).limit(most).select("x").collect()
    return np.array([np.frombuffer(row["x"]) for row in drawn])


def starting_centers(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Means of k clusters that have settled on the sample.

    They start from rows of it, each drawn with a chance that grows with its distance to those before.
    """
    rng = np.random.default_rng(seed)
    chosen = [int(rng.integers(len(sample)))]
    nearest = _distances(sample, sample[chosen])[:, 0]
    while len(chosen) < k:
        total = nearest.sum()
        chosen.append(int(rng.choice(len(sample), p=nearest / total)) if total > 0 else chosen[-1])
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    centers = sample[chosen]
    for _ in range(MOST_ROUNDS):
        distances = _distances(sample, centers)
        inside = (distances.argmin(axis=1) == np.arange(k)[:, None]).astype(float)
        counts = inside.sum(axis=1)
        means = _means(counts, inside @ sample, centers)
        empty = np.flatnonzero(counts == 0)
        farthest = np.argsort(-distances.min(axis=1), kind="stable")[:len(empty)]
        farthest = farthest[distances.min(axis=1)[farthest] > 1e-12]
        means[empty[:len(farthest)]] = sample[farthest]
        if np.array_equal(means, centers):
            break
        centers = means
    return centers


def _means(counts: np.ndarray, sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The mean of each cluster; an empty one stays where it was."""
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], before)


def _measure(fits: list[Fit]) -> Callable[[np.ndarray, np.ndarray], dict[int, np.ndarray]]:
    """Counts, sums and squared lengths of each cluster and the inertia, in one array per fit.

    The clusters of many fits are compared with the rows at once.
    """
    known = [(f.sample, f.centers) for f in fits]

    def measure(x: np.ndarray, samples: np.ndarray) -> dict[int, np.ndarray]:
        found, squares = {}, np.einsum("ij,ij->i", x, x)
        for first in range(0, len(known), FITS_AT_ONCE):
            part = known[first:first + FITS_AT_ONCE]
            centers = np.concatenate([c for _, c in part])
            distances = np.maximum(squares - 2 * (centers @ x.T) + (centers * centers).sum(axis=1)[:, None], 0)
            inside, inertias, ends = np.empty_like(distances), [], np.cumsum([len(c) for _, c in part])
            for (sample, c), end in zip(part, ends, strict=True):
                own = distances[end - len(c):end]
                held = inside[end - len(c):end]
                held[:] = own.argmin(axis=0) == np.arange(len(c))[:, None]
                nearest = own.min(axis=0)
                if sample is not None:
                    drawn = samples >> sample & 1
                    held *= drawn
                    nearest *= drawn
                inertias.append(nearest.sum())
            sums = zip(*[np.split(s, ends[:-1]) for s in (inside.sum(axis=1), inside @ x, inside @ squares)], inertias)
            for number, (counts, rows, lengths, inertia) in enumerate(sums, first):
                found[number] = np.concatenate([counts, rows.ravel(), lengths, [inertia]])
        return found

    return measure


def _farthest(table: FitTable, fit: Fit, most: int) -> np.ndarray:
    """The ``most`` rows of a fit that lie farthest from their nearest mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, x, samples = vectors(batch)
            away = _distances(x, fit.centers).min(axis=1) if len(x) else np.zeros(0)
            wanted = away > 1e-12
            if fit.sample is not None:
                wanted &= samples >> fit.sample & 1 == 1
            rows = np.flatnonzero(wanted)
            rows = rows[np.lexsort((keys[rows], -away[rows]))[:most]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[rows], pa.int64()), pa.array(away[rows], pa.float64()),
                                              pa.array(list(x[rows]), pa.list_(pa.float64()))], ["key", "away", "x"])

    found = table.rows.mapInArrow(run, "key bigint, away double, x array<double>")
    return np.array([r["x"] for r in found.orderBy(F.desc("away"), "key").limit(most).collect()])


def _apart(fits: list[Fit]) -> list[Fit]:
    """The fits without those whose means an earlier one of the same k and resample has too.

    Fits that have met would go on alike and end with the same segments.
    """
    first: dict[tuple, Fit] = {}
    for fit in fits:
        means = np.round(fit.centers, 9) + 0.0
        first.setdefault((fit.k, fit.sample, means[np.lexsort(means.T)].tobytes()), fit)
    return list(first.values())


def run_fits(table: FitTable, wanted: list[tuple[int, int | None]], seed: int, starts: int) -> list[Fit]:
    """The best of ``starts`` fits for each (k, resample) of ``wanted``, by inertia, then by start.

    A fit has settled when every household is with its nearest mean and no cluster is
    empty while households differ from their mean; an empty cluster moves to the
    household farthest from its own mean.  Clusters are numbered by their smallest household key.
    """
    if not table.n:
        return []
    drawn = drawn_rows(table, seed)
    begun = {(k, start): starting_centers(drawn, k, seed + start)
             for k in {k for k, _ in wanted} for start in range(starts)}
    fits = _apart([Fit(k, start, sample, begun[k, start]) for k, sample in wanted for start in range(starts)])
    open_ = fits
    for _ in range(MOST_ROUNDS):
        moving, totals = [], summed(table, _measure(open_))
        for number, fit in enumerate(open_):
            d = fit.centers.shape[1]
            fit.counts, sums, fit.squares, inertia = np.split(totals[number], np.cumsum([fit.k, fit.k * d, fit.k]))
            fit.inertia = float(inertia[0])
            means = _means(fit.counts, sums.reshape(fit.k, d), fit.centers)
            empty = np.flatnonzero(fit.counts == 0)
            far = _farthest(table, fit, len(empty)) if len(empty) else []
            for cluster, row in zip(empty, far):
                means[cluster] = row
            if not np.array_equal(means, fit.centers):
                fit.centers = means
                moving.append(fit)
        fits = _apart(fits)
        kept = {id(fit) for fit in fits}
        open_ = [fit for fit in moving if id(fit) in kept]
        if not open_:
            break
    else:
        raise RuntimeError(f"{len(open_)} k-means fits still move after {MOST_ROUNDS} rounds")
    best = [min((f for f in fits if (f.k, f.sample) == w), key=lambda f: (float(f"{f.inertia:.9e}"), f.start))
            for w in wanted]
    _number(table, best)
    return best


def _number(table: FitTable, fits: list[Fit]) -> None:
    """Number the clusters of each fit by their smallest household key, empty ones last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, x, samples = vectors(batch)
            rows = []
            for number, fit in enumerate(fits) if len(x) else ():
                label = _distances(x, fit.centers).argmin(axis=1)
                inside = np.ones(len(x), bool) if fit.sample is None else samples >> fit.sample & 1 == 1
                rows += [(number, c, int(keys[inside & (label == c)].min())) for c in np.unique(label[inside])]
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["fit", "cluster", "key"])

    first = table.rows.mapInArrow(run, "fit bigint, cluster bigint, key bigint")
    found = {(fit, cluster): key for fit, cluster, key in first.groupBy("fit", "cluster").agg(F.min("key")).collect()}
    for number, fit in enumerate(fits):
        order = sorted(range(fit.k), key=lambda c: ((number, c) not in found, found.get((number, c), 0), c))
        fit.numbers = np.empty(fit.k, np.int32)
        fit.numbers[order] = np.arange(fit.k)


def feature_products(z: DataFrame, names: list[str]) -> np.ndarray:
    """The d x d matrix of summed products of every two features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), len(names)))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["total"])

    rows = z.select(*[F.col(n).cast("double") for n in names]).mapInArrow(run, "total array<double>").collect()
    return sum((np.array(r["total"]) for r in rows), np.zeros(len(names) ** 2)).reshape(len(names), -1)


def labels_of(table: FitTable, fits: dict[str, Fit]) -> DataFrame:
    """Per household the segment number each fit gives it, in columns named by ``fits``."""
    known = [(f.centers, f.numbers) for f in fits.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x, _ = vectors(batch)
            labels = [pa.array(numbers[_distances(x, centers).argmin(axis=1)] if len(x) else [], pa.int32())
                      for centers, numbers in known]
            yield pa.RecordBatch.from_arrays([batch.column(HH), batch.column("samples"), *labels],
                                             [HH, "samples", *fits])

    kinds = ", ".join(f"{name} int" for name in fits)
    return table.rows.mapInArrow(run, f"{HH} {table.rows.schema[HH].dataType.simpleString()}, samples bigint, {kinds}")


def silhouettes(table: FitTable, fits: list[Fit]) -> list[float]:
    """Mean silhouette of each fit with squared Euclidean distance, exactly.

    The mean squared distance from a household to a cluster follows from the cluster's
    size, mean and mean squared length.  A household alone in its cluster scores 0.
    """
    known = [(f.centers, f.counts, f.squares) for f in fits]

    def measure(x: np.ndarray, _: np.ndarray) -> dict[int, np.ndarray]:
        found = {}
        for number, (centers, counts, squares) in enumerate(known):
            distances = _distances(x, centers)
            label, row = distances.argmin(axis=1), np.arange(len(x))
            spread = squares / np.maximum(counts, 1) - (centers * centers).sum(axis=1)
            mean = np.where(counts > 0, distances + spread, np.inf)
            n = counts[label]
            own = mean[row, label] * n / np.maximum(n - 1, 1)
            mean[row, label] = np.inf
            other = mean.min(axis=1)
            largest = np.maximum(own, other)
            counted = (n > 1) & np.isfinite(other) & (largest > 0)
            found[number] = np.where(counted, (other - own) / np.where(counted, largest, 1), 0).sum(keepdims=True)
        return found

    totals = summed(table, measure)
    return [float(totals[number][0]) / table.n for number in range(len(fits))]
