"""Standardisation, k-means, Gaussian mixtures, silhouettes, resampling and PCA.

Feature tables are ``(household_key, <numeric columns>)``.  What the driver gets
is bounded by the number of clusters and features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.household import HH
from basketry.operators.kmeans import (Fit, FitTable, feature_products, fit_table, labels_of, run_fits,
                                       silhouettes)
from basketry.operators.mixture import fit_mixture, mixture_labels
from basketry.operators.profiles import adjusted_rand_index
from basketry.session import checkpointed

SEED = 42
KMEANS_STARTS = 10
GMM_STARTS = 5
K_RANGE = (4, 5, 6, 7, 8)
BOOTSTRAP_RUNS = 10
#: Student's t for a 99 % interval around the mean of eight values.
T_99 = 3.5
BOOTSTRAP_FRACTION = 0.8


# --------------------------------------------------------------------------- scaling

def feature_moments(features: DataFrame, names: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (one pass)."""
    aggs = []
    for i, n in enumerate(names):
        c = F.col(n).cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = features.agg(*aggs).first()
    return {n: (row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0) for i, n in enumerate(names)}


def standardize(features: DataFrame, names: list[str],
                moments: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """z = (x - mean) / population deviation per feature; constant features -> 0.

    The moments are d scalars, computed once (or passed in, e.g. full-data
    moments applied to a sample) and inlined into a projection.
    """
    if moments is None:
        moments = feature_moments(features, names)
    cols = []
    for n in names:
        mean, sd = moments[n]
        x = F.col(n).cast("double")
        cols.append((((x - F.lit(mean)) / F.lit(sd)) if sd > 0 else F.lit(0.0) * x).alias(n))
    return features.select(HH, *cols)


def standardized_long(features: DataFrame, names: list[str]) -> DataFrame:
    """Raw value and z per household and feature, one row each."""
    z = standardize(features, names).select(HH, *[F.col(n).alias(f"z__{n}") for n in names])
    joined = features.select(HH, *names).join(z, HH)
    rows = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"),
                              F.col(f"z__{n}").alias("z")) for n in names])
    return joined.select(HH, F.inline(rows))


# --------------------------------------------------------------------------- k-means

def _xarr(names: list[str]) -> F.Column:
    return F.array(*[F.col(n).cast("double") for n in names])


def _lit_arr(values) -> F.Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _dot(x: F.Column, values) -> F.Column:
    """x . v for an array column x and a constant vector v (a fold, so its
    size does not grow the generated code with the feature count)."""
    return F.aggregate(F.zip_with(x, _lit_arr(values), lambda a, b: a * b), F.lit(0.0),
                       lambda acc, v: acc + v)


@dataclass
class KMeansResult:
    """Labels ``(household_key, segment_id)`` of the best start and its inertia,
    the sum of squared distances to the own segment's mean."""

    labels: DataFrame
    inertia: float
    fit: Fit


def kmeans_fit(z: DataFrame, names: list[str], k: int, seed: int = SEED,
               starts: int = KMEANS_STARTS) -> KMeansResult | None:
    """Best of ``starts`` seeded k-means fits by inertia; None without households.

    Every household ends with its nearest segment mean, and segments are numbered
    by their smallest household key.
    """
    table = fit_table(z, names)
    for fit in run_fits(table, [(k, None)], seed, starts):
        return KMeansResult(labels_of(table, {"segment_id": fit}).drop("samples"), fit.inertia, fit)
    return None


# --------------------------------------------------------------------------- silhouettes

def silhouette_squared(z: DataFrame, names: list[str], labels: DataFrame,
                       label_col: str = "segment_id") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, exactly, in linear time.

    For squared distances the mean distance from x to a cluster C is
    |x|^2 - 2 x.mu_C + mean_C(|y|^2), so only k cluster summaries (size, mean
    vector, mean squared norm) are needed.  Own-cluster means exclude the point
    itself (factor n/(n-1)); a point alone in its cluster, or with a = b = 0,
    scores 0.
    """
    df = (z.select(HH, *names).join(labels.select(HH, F.col(label_col).alias("lbl")), HH)
          .withColumn("_vec", _xarr(names)))
    sq = F.aggregate(F.transform("_vec", lambda a: a * a), F.lit(0.0), lambda acc, v: acc + v)
    df = df.withColumn("_sq", sq)
    stats = df.groupBy("lbl").agg(F.count(F.lit(1)).alias("n"), F.avg("_sq").alias("m2"),
                                  *[F.avg(n).alias(n) for n in names]).collect()
    if not stats:
        return df.sparkSession.createDataFrame([(0, None)], "n_households long, silhouette double")
    dist = {}
    for r in stats:
        dot = _dot(F.col("_vec"), [r[n] for n in names])
        dist[r["lbl"]] = (F.col("_sq") - 2 * dot + F.lit(float(r["m2"])), int(r["n"]))
    a_expr = None
    for lbl, (d, n) in dist.items():
        own = F.lit(float("nan")) if n < 2 else d * F.lit(n / (n - 1.0))
        a_expr = (F.when(F.col("lbl") == lbl, own) if a_expr is None
                  else a_expr.when(F.col("lbl") == lbl, own))
    b_parts = [F.when(F.col("lbl") != lbl, d) for lbl, (d, _) in dist.items()]
    b_expr = F.least(*b_parts) if len(b_parts) > 1 else b_parts[0]
    scored = df.select(a_expr.alias("a"), b_expr.alias("b"))
    s = (F.when(F.isnan("a") | F.col("b").isNull(), F.lit(0.0))
         .when(F.greatest("a", "b") <= 0, F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    return scored.agg(F.count(F.lit(1)).alias("n_households"), F.avg(s).alias("silhouette"))


def _sample_silhouette(rows: pa.Table) -> pa.Table:
    """Mean silhouette of one sample, each cluster weighted by its whole size."""
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    labels, label = np.unique(rows["lbl"].to_numpy(), return_inverse=True)
    sizes = np.zeros(len(labels))
    sizes[label] = rows["size"].to_numpy()
    inside = (label[:, None] == np.arange(len(labels))).astype(float)
    counts, total = inside.sum(axis=0), np.zeros(len(labels))
    squares = (x * x).sum(axis=1)
    for start in range(0, len(x), 1024):
        part = slice(start, start + 1024)
        away = np.sqrt(np.maximum(squares[part, None] + squares - 2 * x[part] @ x.T, 0))
        mean, own, row = away @ inside, label[part], np.arange(len(x[part]))
        near = mean[row, own] / np.maximum(counts[own] - 1, 1)
        mean /= counts
        mean[row, own] = np.inf
        far = mean.min(axis=1)
        counted = (counts[own] > 1) & np.isfinite(far) & (np.maximum(near, far) > 0)
        scores = np.where(counted, (far - near) / np.where(counted, np.maximum(near, far), 1), 0)
        total += np.bincount(own, weights=scores, minlength=len(labels))
    return pa.table({"silhouette": [float((total / counts * sizes).sum() / sizes.sum())]})


def silhouette_euclidean(z: DataFrame, names: list[str], labels: DataFrame, label_col: str = "segment_id",
                         tolerance: float = 0.02, draws: int = 8, first_rows: int = 250, seed: int = SEED) -> DataFrame:
    """Mean silhouette with plain Euclidean distance, estimated to within ``tolerance``.

    Plain distances do not decompose, so each of ``draws`` tasks compares the households of
    a sample of its own, ``first_rows`` of each cluster to begin with.  Samples double until their
    mean has settled and their spread leaves an error of at most half the tolerance, with 99 % confidence;
    a cluster smaller than its sample is taken whole, so small tables give the exact value.

    Returns ``n_households``, ``n_used`` (those in any sample), ``silhouette`` and ``distance``.
    """
    x = F.array(*[F.col(n).cast("double") for n in names])
    rows = checkpointed(z.select(HH, x.alias("x")).join(labels.select(HH, F.col(label_col).alias("lbl")), HH))
    sizes = rows.groupBy("lbl").agg(F.count("*").alias("size"))
    n, largest = sizes.agg(F.sum("size"), F.max("size")).first()
    if not n:
        return rows.sparkSession.createDataFrame(
            [(0, 0, None, "euclidean")], "n_households long, n_used long, silhouette double, distance string")
    chance = F.pmod(F.xxhash64(F.lit(seed), "draw", HH), F.lit(1 << 40)) / (1 << 40)
    drawn = rows.join(sizes, "lbl").withColumn("draw", F.explode(F.array(*[F.lit(d) for d in range(draws)])))
    before, wanted = float("inf"), first_rows
    while True:
        sample = drawn.where(chance < F.lit(wanted) / F.col("size"))
        found = [r[0] for r in sample.groupBy("draw").applyInArrow(_sample_silhouette, "silhouette double").collect()]
        now = float(np.mean(found))
        error = abs(now - before) + T_99 * np.std(found, ddof=1) / np.sqrt(draws)
        if wanted >= largest or error <= tolerance / 2:
            break
        before, wanted = now, 2 * wanted
    return sample.agg(F.lit(n).cast("long").alias("n_households"), F.count_distinct(HH).alias("n_used"),
                      F.lit(now).alias("silhouette"), F.lit("euclidean").alias("distance"))


# --------------------------------------------------------------------------- sweep, mixture

@dataclass
class KSweep:
    """k-means fits over several k, and of resamples with the selected k.

    ``rows`` has (k, n_households, inertia, silhouette, selected); the largest
    silhouette selects k, the smallest k on ties.
    """

    table: FitTable
    rows: list[tuple]
    best: Fit | None

    @property
    def selected_k(self) -> int | None:
        return self.best.k if self.best else None

    @property
    def labels(self) -> DataFrame:
        """(household_key, segment_id) of the selected fit."""
        if self.best is None:
            return self.table.rows.select(HH, F.lit(None).cast("int").alias("segment_id"))
        return labels_of(self.table, {"segment_id": self.best}).drop("samples")


def kmeans_k_sweep(z: DataFrame, names: list[str], k_values=K_RANGE, seed: int = SEED,
                   starts: int = KMEANS_STARTS, samples: list[DataFrame] = ()) -> KSweep:
    """Fit k-means for each k, all at once; ``samples`` are kept for :func:`bootstrap_stability`."""
    table = fit_table(z, names, samples)
    fits = run_fits(table, [(k, None) for k in k_values], seed, starts)
    scores = silhouettes(table, fits)
    best = max(zip(scores, fits), key=lambda x: (x[0], -x[1].k), default=(None, None))[1]
    return KSweep(table, [(f.k, int(f.counts.sum()), f.inertia, s, f is best)
                          for f, s in zip(fits, scores)], best)


def gmm_labels(table: FitTable, k: int, seed: int = SEED, starts: int = GMM_STARTS) -> tuple[DataFrame, float] | None:
    """Labels ``gmm_label`` of the best of ``starts`` seeded Gaussian mixtures and its log-likelihood."""
    fit = fit_mixture(table, k, seed, starts)
    return (mixture_labels(table, fit, "gmm_label"), fit.log_likelihood) if fit else None


# --------------------------------------------------------------------------- resampling

def bootstrap_sample(population: DataFrame, seed: int = SEED,
                     fraction: float = BOOTSTRAP_FRACTION) -> DataFrame:
    """Exactly floor(fraction * n) distinct households, repeatable per seed.

    The households first by a seeded hash of their key form the sample.  Counts
    of 1,024 hash ranges tell in which range it ends, and only that one is sorted.
    """
    drawn = population.select(HH).distinct().withColumn("h", F.xxhash64(F.col(HH), F.lit(seed)))
    drawn = drawn.withColumn("range", F.shiftright("h", 54))
    counts = sorted(map(tuple, drawn.groupBy("range").count().collect()))
    left = int(np.floor(fraction * sum(n for _, n in counts)))
    last = None
    for last, n in counts:
        if n > left:
            break
        left -= n
    else:
        return drawn.select(HH)
    return drawn.where(F.col("range") < last).select(HH).unionByName(
        drawn.where(F.col("range") == last).orderBy("h", HH).limit(left).select(HH))


def bootstrap_samples(z: DataFrame, runs: int = BOOTSTRAP_RUNS, seed: int = SEED,
                      fraction: float = BOOTSTRAP_FRACTION) -> list[DataFrame]:
    """One resample of the households per run, each with a seed of its own."""
    return [bootstrap_sample(z.select(HH), seed=seed + run, fraction=fraction) for run in range(runs)]


def bootstrap_stability(sweep: KSweep, runs: int = BOOTSTRAP_RUNS, seed: int = SEED,
                        starts: int = KMEANS_STARTS) -> list[tuple]:
    """Refit the selected k on each resample of ``sweep`` and compare with its segments.

    Returns (run, n_sampled, ari) tuples.  The resamples keep the full data's
    standardisation.
    """
    if sweep.best is None or not runs:
        return []
    fits = run_fits(sweep.table, [(sweep.best.k, run) for run in range(runs)], seed, starts)
    both = labels_of(sweep.table, {"whole": sweep.best} | {f"run_{f.sample}": f for f in fits})
    inside = F.array(*[F.when(F.shiftright("samples", f.sample).bitwiseAND(F.lit(1)) == 1, F.struct(
        F.lit(f.sample).alias("run"), F.col(f"run_{f.sample}").alias("again"))) for f in fits])
    runs = both.select("whole", F.inline(F.array_compact(inside)))
    return sorted(map(tuple, adjusted_rand_index(runs, "whole", "again", ["run"]).collect()))


# --------------------------------------------------------------------------- PCA

def pca_coordinates(z: DataFrame, names: list[str], n_components: int = 2) -> DataFrame:
    """Coordinates on the leading principal components of the z-vectors.

    Tasks add up products of features; the driver gets the eigenvectors of their
    d x d total (d = feature count).  Each component is signed so that its
    largest-magnitude entry is positive; projection is a fold over the features.
    """
    leading = np.linalg.eigh(feature_products(z, names))[1][:, ::-1][:, :n_components]
    signs = np.sign(leading[np.abs(leading).argmax(axis=0), np.arange(leading.shape[1])])
    x = _xarr(names)
    return z.select(HH, *[_dot(x, v).alias(f"pca_{c + 1}") for c, v in enumerate((leading * signs).T)])
