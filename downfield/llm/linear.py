"""Logistic regression over sparse presence features, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.frames import map_texts


def chance(margin: float) -> float:
    """Logistic function, safe for margins of any size."""
    return float(1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0))))


def train(examples: Sequence[np.ndarray], labels: Sequence[int], buckets: int, updates: int = 50_000,
          rate: float = 0.2, l1: float = 1.0, l2: float = 1.0) -> np.ndarray:
    """Weights per bucket by FTRL-proximal updates; bucket 0 holds the intercept.

    The examples are passed over until there were `updates` updates at least. Each lists the distinct buckets that are present in it.
    Every update keeps, per bucket, the sum of gradients and of their squares, from which the weight follows directly;
    `l1` keeps buckets without steady evidence at exactly zero. Without examples all weights are
    zero, so every score is one half.
    """
    lean = np.zeros(buckets)
    squares = np.zeros(buckets)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lean[at]
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((1.0 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(-(-updates // len(examples)) if examples else 0):
        for present, label in zip(examples, labels, strict=True):
            at = np.append(present, 0)
            w = weights(at)
            slope = chance(w.sum()) - label
            grown = squares[at] + slope * slope
            lean[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None)).astype(np.float32)


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                      features: Callable[[str], np.ndarray],
                      bound: int) -> tuple[list[np.ndarray], list[int]]:
    """Features and labels of at most `bound` labelled documents that satisfy `learn`.

    The rows are the first by a hash of the id, so the choice is even over the table and the
    same in every run. Only these rows reach the driver.
    """
    chosen = (labels.where(learn & F.col(label).isNotNull())
              .select(F.col("doc_id"), F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound))
    # At most `bound` ids and labels: small enough to send to every executor.
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def described(keys: list[Any], texts: list[str]) -> list[Any]:
        return [keys, [features(t).astype(np.int32) for t in texts]]

    key = F.struct("doc_id", "y").alias("row")
    rows = map_texts(joined.select(key, "text"), "row", "text", described,
                     "row struct<doc_id: long, y: int>, present array<int>")
    table = rows.orderBy(F.xxhash64("row.doc_id"), "row.doc_id").select("row.y", "present").toArrow()
    present = table.column("present").combine_chunks()
    return [np.asarray(x.values) for x in present], table.column("y").to_pylist()


def score_texts(docs: DataFrame, features: Callable[[str], np.ndarray],
                weights: np.ndarray) -> DataFrame:
    """`doc_id, score` for every row: the logistic of the sum of its features' weights."""
    def scored(keys: list[Any], texts: list[str]) -> list[Any]:
        return [keys, [chance(weights[features(t)].sum() + weights[0]) for t in texts]]

    return map_texts(docs, "doc_id", "text", scored, "doc_id long, score double")
