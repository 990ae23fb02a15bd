"""Gaussian mixtures with full covariances, all starts fitted together.

Each round is one Spark job: tasks stream their rows and return weighted sums, which are
added up exactly, so equal input gives equal labels in whatever order rows and tasks come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.operators.household import HH
from basketry.operators.kmeans import FitTable, drawn_rows, starting_centers, summed, vectors

MOST_ROUNDS = 200
#: A start has settled once its mean log-likelihood rises by less.
TOLERANCE = 1e-4
#: A task's sums hold products of all features, a megabyte or more for each start.
DIRECT_TASKS = 4
#: Added to every variance, so that features which don't vary in a component do no harm.
RIDGE = 1e-6


@dataclass
class Mixture:
    start: int
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -np.inf


def _log_densities(x: np.ndarray, fit: Mixture) -> np.ndarray:
    """Log of weight times density of every row in every component."""
    found = np.empty((len(x), len(fit.weights)))
    for c, (weight, mean, covariance) in enumerate(zip(fit.weights, fit.means, fit.covariances, strict=True)):
        root = np.linalg.cholesky(covariance)
        scaled = (x - mean) @ np.linalg.inv(root).T
        found[:, c] = (np.log(max(weight, 1e-300)) - np.log(np.diag(root)).sum()
                       - (len(mean) * np.log(2 * np.pi) + (scaled * scaled).sum(axis=1)) / 2)
    return found


def _sums(x: np.ndarray, fit: Mixture) -> np.ndarray:
    """Log-likelihood, and weight, weighted sum and weighted products of the rows of each component.

    Sums and products are of distances to the component's present mean: for households far from the
    average, products of the features themselves would leave no digits for the covariance.
    """
    logs = _log_densities(x, fit)
    most = logs.max(axis=1, keepdims=True)
    shares = np.exp(logs - most)
    total = shares.sum(axis=1, keepdims=True)
    shares /= total
    sums, products = [], []
    for share, mean in zip(shares.T, fit.means, strict=True):
        root = np.sqrt(share)
        away = (x - mean) * root[:, None]
        sums.append(root @ away)
        products.append(away.T @ away)
    return np.concatenate([[(most + np.log(total)).sum()], shares.sum(axis=0), np.ravel(sums), np.ravel(products)])


def _step(fit: Mixture, sums: np.ndarray) -> float:
    """Move a mixture to what its sums say; returns by how much its log-likelihood has risen."""
    k, d = fit.means.shape
    likelihood, weights, moves, products = np.split(sums, np.cumsum([1, k, k * d]))
    rise, fit.log_likelihood = likelihood[0] - fit.log_likelihood, float(likelihood[0])
    held = np.maximum(weights, 1e-10)
    fit.weights = weights / weights.sum()
    moves = moves.reshape(k, d) / held[:, None]
    fit.means = fit.means + moves
    fit.covariances = (products.reshape(k, d, d) / held[:, None, None]
                       - moves[:, :, None] * moves[:, None, :] + RIDGE * np.eye(d))
    return float(rise)


def _begin(sample: np.ndarray, k: int, start: int, seed: int) -> Mixture:
    """A mixture around settled clusters of the sample, fitted to the sample first."""
    centers = starting_centers(sample, k, seed + start)
    label = ((sample[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    whole = np.cov(sample.T, bias=True).reshape(sample.shape[1], -1) + RIDGE * np.eye(sample.shape[1])
    covariances = [np.cov(sample[label == c].T, bias=True).reshape(whole.shape) + RIDGE * np.eye(len(whole))
                   if (label == c).sum() > 1 else whole for c in range(k)]
    fit = Mixture(start, np.maximum(np.bincount(label, minlength=k), 1) / len(sample), centers, np.array(covariances))
    for _ in range(MOST_ROUNDS):
        if _step(fit, _sums(sample, fit)) < TOLERANCE * len(sample):
            break
    fit.log_likelihood = -np.inf
    return fit


def fit_mixture(table: FitTable, k: int, seed: int, starts: int) -> Mixture | None:
    """The likeliest of ``starts`` mixtures of ``k`` components; None without rows."""
    if not table.n:
        return None
    sample = drawn_rows(table, seed)
    fits = [_begin(sample, k, start, seed) for start in range(starts)]
    open_ = fits
    for _ in range(MOST_ROUNDS):
        now = list(open_)
        totals = summed(table, lambda x, _: {fit.start: _sums(x, fit) for fit in now}, DIRECT_TASKS)
        open_ = [fit for fit in open_ if _step(fit, totals[fit.start]) >= TOLERANCE * table.n]
        if not open_:
            break
    return max(fits, key=lambda fit: (float(f"{fit.log_likelihood:.9e}"), -fit.start))


def mixture_labels(table: FitTable, fit: Mixture, name: str) -> DataFrame:
    """The likeliest component of every household, in column ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x, _ = vectors(batch)
            label = _log_densities(x, fit).argmax(axis=1) if len(x) else []
            yield pa.RecordBatch.from_arrays([batch.column(HH), pa.array(label, pa.int32())], [HH, name])

    return table.rows.mapInArrow(run, f"{HH} {table.rows.schema[HH].dataType.simpleString()}, {name} int")
