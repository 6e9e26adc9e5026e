"""Logistic regression of all walk-forward folds at once, by distributed Newton steps.

A step is one job: every partition adds up loss, slope and curvature of its rows for each fold
they train, and Spark sums these per fold. Only the sums, whose size depends on the number of
folds and features, reach the driver, so a fit uses all training rows, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

FoldKey = tuple[str, int]

# A fold is solved once no coefficient would still move by this much.
SETTLED = 1e-7
STEPS = 1000


@dataclass(frozen=True)
class Scaling:
    """Mean and deviation of a fold's training rows, and the loss weights of labels 0 and 1."""
    mean: np.ndarray
    deviation: np.ndarray
    weights: tuple[float, float]

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Standardised features; one that is constant in training becomes 0."""
        return (x - self.mean) / np.where(self.deviation > 1e-12, self.deviation, np.inf)


def chance(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0)))


def matrix(column: pa.ChunkedArray | pa.Array, n_features: int) -> np.ndarray:
    """A column of equally long number lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)


def with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack((x, np.ones((len(x), 1))))


def row_sums(x: np.ndarray, y: np.ndarray, weights: tuple[float, float], at: np.ndarray) -> np.ndarray:
    """Loss, slope and upper half of the curvature of some rows at the coefficients `at`."""
    margin = x @ at
    p, weight = chance(margin), np.where(y == 1, weights[1], weights[0])
    curve = (x.T * (weight * p * (1 - p))) @ x
    return np.concatenate(([weight @ np.logaddexp(0.0, (1 - 2 * y) * margin)], x.T @ (weight * (p - y)),
                           curve[np.triu_indices(len(at))]))


def fold_sums(rows: DataFrame, scaling: Mapping[FoldKey, Scaling],
              at: Mapping[FoldKey, np.ndarray]) -> dict[FoldKey, np.ndarray]:
    """`row_sums` over all training rows of each fold in `at`, in one job."""
    n_features = len(next(iter(scaling.values())).mean)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[FoldKey, np.ndarray] = {}
        for batch in batches:
            target = np.array(batch.column("target").to_pylist())
            season, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("season", "label"))
            x = matrix(batch.column("x"), n_features)
            for fold, coefficients in at.items():
                here = (target == fold[0]) & (season < fold[1])
                if here.any():
                    found = row_sums(with_constant(scaling[fold].apply(x[here])), y[here],
                                     scaling[fold].weights, coefficients)
                    sums[fold] = sums[fold] + found if fold in sums else found
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in sums], pa.string()), pa.array([s for _, s in sums], pa.int32()),
             pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["target", "test_season", "sums"])

    # Each task sends the sums of all folds, so there are only as many tasks as keep all cores busy.
    total = (rows.select("target", "season", "label", "x")
             .coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
             .mapInArrow(add_up, "target string, test_season int, sums array<double>")
             .groupBy("target", "test_season").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")))
    return {(r["target"], r["test_season"]): r["sums"].toArray() for r in total.collect()}


def fit_logistic(rows: DataFrame, scaling: Mapping[FoldKey, Scaling]) -> dict[FoldKey, np.ndarray]:
    """Coefficients per fold, the constant's last, from `rows` (`target, season, label, x`).

    A fold `(target, season)` learns from all rows of its target and earlier seasons. The
    coefficients minimise half their sum of squares plus the weighted log loss. A step that raises
    the loss is halved until it no longer does.
    """
    solved: dict[FoldKey, np.ndarray] = {}
    size = len(next(iter(scaling.values())).mean) + 1 if scaling else 0
    upper = np.triu_indices(size)
    # Of each open fold: its best coefficients, their loss, and the move to be tried from there.
    best = {fold: (np.zeros(size), np.inf, np.zeros(size)) for fold in scaling}
    for _ in range(STEPS):
        if not best:
            break
        tried = {fold: start - move for fold, (start, _, move) in best.items()}
        for fold, sums in fold_sums(rows, scaling, tried).items():
            at, (start, least, move) = tried[fold], best[fold]
            loss = sums[0] + at @ at / 2
            if loss > least * (1 + 1e-12):
                best[fold] = start, least, move / 2
            else:
                curve = np.zeros((size, size))
                curve[upper] = sums[size + 1:]
                curve = curve + np.triu(curve, 1).T + np.eye(size)
                best[fold] = at, loss, np.linalg.solve(curve, sums[1:size + 1] + at)
            if np.abs(best[fold][2]).max() < SETTLED:
                solved[fold] = best.pop(fold)[0]
    return solved | {fold: start for fold, (start, _, _) in best.items()}
