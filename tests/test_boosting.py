"""How much work the boosted trees and the logistic regression do, and how it is dealt over tasks."""

from __future__ import annotations

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F

from downfield.operators import boosting, logistic


@pytest.mark.parametrize("settings", [boosting.WEIGHTED, boosting.UNWEIGHTED])
def test_a_cut_sums_up_only_its_smaller_side(monkeypatch, settings):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(4000, 10))
    y = (x[:, 0] + x[:, 1] * x[:, 2] > 0).astype(float)
    summed, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda at, *rest: summed.append(len(at)) or count(at, *rest))
    boosting.fit_trees(x, y, np.ones(len(y)), dataclasses.replace(settings, trees=5))
    drawn = 5 * settings.rows * len(y) * settings.features * x.shape[1]
    assert sum(summed) < 7 * drawn


def test_mirrored_features_give_the_same_tree():
    draw = np.random.default_rng(4)
    x = draw.integers(0, 20, size=(2000, 8)).astype(float)
    y = (x[:, 0] + x[:, 1] > 18).astype(float)
    settings = dataclasses.replace(boosting.WEIGHTED, trees=1, features=1.0)
    alone = boosting.fit_trees(x, y, np.ones(len(y)), settings)
    beside = boosting.fit_trees(np.hstack((x, -x)), y, np.ones(len(y)), settings)
    assert (beside[:, :, 0] < 8).all()
    assert np.array_equal(alone[:, :, 4], beside[:, :, 4])


def test_rows_end_in_the_leaf_that_their_values_lead_to():
    # Feature 1 up to 0.5: leaf 1. Above it, feature 0 up to -1: leaf 3, else leaf 4.
    deep = [[1, 0.5, 1, 2, 9], [-1, 0, 0, 0, 0.25], [0, -1.0, 3, 4, 9], [-1, 0, 0, 0, -2.0], [-1, 0, 0, 0, 3.0]]
    flat = [[-1, 0, 0, 0, 0.5]] + [[-1, 0, 0, 0, 0]] * 4
    x = np.array([[0.0, 0.5], [-1.0, 0.6], [-0.9, 0.6]] * 30_000)
    found = boosting.tree_chances(np.array([deep, flat]), x)
    assert np.allclose(found, np.tile(1 / (1 + np.exp([-0.75, 1.5, -3.5])), 30_000), atol=1e-12)


def test_few_tasks_send_logistic_sums(spark, monkeypatch):
    rows = spark.range(400).select(
        F.lit("home_win").alias("target"), F.lit(2010).alias("season"), (F.col("id") % 2).cast("double").alias("label"),
        F.array((F.col("id") % 7).cast("double")).alias("x")).repartition(100)
    tasks, plain = [], type(rows).mapInArrow

    def noted(frame, *rest):
        tasks.append(frame.rdd.getNumPartitions())
        return plain(frame, *rest)

    monkeypatch.setattr(type(rows), "mapInArrow", noted)
    fold = "home_win", 2011
    sums = logistic.fold_sums(rows, {fold: logistic.Scaling(np.zeros(1), np.ones(1), (1.0, 1.0))}, {fold: np.zeros(2)})
    assert abs(sums[fold][0] - 400 * np.log(2)) < 1e-9
    assert tasks == [2 * spark.sparkContext.defaultParallelism]
