"""Ingest laws: keep-first and newest-wins merges, replay order, idempotence and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from downfield.sources import keep_first


def _small(root):
    return os.path.join(root, "sf0.001")


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="store-"), name)


def _chunks(feed, n=3):
    times = sorted(r[0] for r in feed.select("fetched_at").distinct().collect())
    cuts = [times[len(times) * i // n] for i in range(1, n)]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("fetched_at") >= lo)
        if hi is not None:
            cond = cond & (F.col("fetched_at") < hi)
        yield feed.where(cond)


def test_deliveries_are_sorted_only_after_the_shuffle(spark):
    # Made-up deliveries: two of each key.
    rows = spark.range(20).selectExpr("id % 10 AS k", "id AS v", "timestamp_seconds(id) AS fetched_at")
    first = keep_first(rows, ["k"])
    before_shuffle = first._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert "hashpartitioning" in before_shuffle and "Sort" not in before_shuffle
    assert sorted(r["v"] for r in first.collect()) == list(range(10))
