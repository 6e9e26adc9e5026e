"""Importance resampling of documents towards a target collection.

Words are hashed into buckets, and a bucket's gain says how much more often the target uses it
than the documents do. A document's weight is the sum of its words' gains, and random noise added
to the weight turns the highest scores into a draw without replacement. The lowest score that is
drawn is found by bisection: exact counts over the written scores narrow it down, then the id
among documents of that score. Only the drawn rows are sorted, by range, to number them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from downfield.llm.frames import map_texts, written

BUCKETS = 10_000
SEED = 2024
# Features whose bucket one worker remembers.
REMEMBERED = 1_000_000
# Scores counted by one job of the bisection: as many as four halvings in a row can ask for.
CUTS_PER_JOB = 15

# Digits, a-z and all bytes beyond ASCII stay; A-Z become a-z; anything else ends a word.
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else 32
               for b in range(256))


class Buckets(dict[bytes, int]):
    """Bucket of each feature: the CRC-32 of its bytes modulo the number of buckets."""

    def __init__(self, count: int, max_words: int) -> None:
        super().__init__()
        self.count, self.max_words = count, max_words

    def __reduce__(self) -> tuple[Any, ...]:
        return Buckets, (self.count, self.max_words)

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.count
        if len(self) < REMEMBERED:
            self[feature] = bucket
        return bucket

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of all its runs of up to `max_words` words."""
        words = text.encode().translate(_PLAIN).split()
        found = list(map(self.__getitem__, words))
        for n in range(2, self.max_words + 1):
            found += [self[b" ".join(words[i:i + n])] for i in range(len(words) - n + 1)]
        return len(words), np.array(found, dtype=np.int64)


def bucket_counts(rows: DataFrame, text: str, buckets: Buckets) -> np.ndarray:
    """How often the features of all texts fall in each bucket; one number per bucket is collected."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets.count, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(buckets.of(value.as_py() or "")[1], minlength=buckets.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets.count, dtype=np.int64)
    sums = rows.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed shares in the target and the documents."""
    size, wanted = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * wanted)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def noise(key: str, seed: int) -> Column:
    """Thousandfold Gumbel noise from the hash of a seed and a row's id: equal in every run."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def reached_by(rows: DataFrame, value: Column, wanted: int) -> int:
    """The largest number that `value` reaches in at least `wanted` rows (1 to all), by bisection."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        parts = min(CUTS_PER_JOB + 1, high - low + 1)
        cuts = [low + (high - low + 1) * i // parts for i in range(1, parts)]
        counts = rows.agg(*(F.count_if(value >= F.lit(cut)) for cut in cuts)).first()
        passed = sum(n >= wanted for n in counts)
        low, high = [low, *cuts][passed], [*(cut - 1 for cut in cuts), high][passed]
    return low


def numbered(rows: DataFrame, folder: str) -> DataFrame:
    """Add `rank`, from 1, by falling score and rising id, without bringing the rows together."""
    ordered = written(
        rows.repartitionByRange(F.desc("score"), F.asc("doc_id"))
        .sortWithinPartitions(F.desc("score"), F.asc("doc_id"))
        .withColumn("place", F.monotonically_increasing_id()), folder)
    # The id counts rows in its low 33 bits, and partitions, which are in order, above them.
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    firsts = ordered.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return (ordered.withColumn("part", part).join(F.broadcast(firsts), "part")
            .withColumn("rank", F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1) + 1)
            .drop("part", "first", "place"))


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = 10, min_words: int = 20,
             max_words: int = 1, buckets: int = BUCKETS, seed: int = SEED,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw `percent` of the documents of `min_words` words or more, towards the texts of `target`.

    Returns `doc_id, n_features, weight, score, rank` for every row; `rank` is null where a row is
    not drawn, and equal scores go to the smaller id. Features are all runs of 1 to `max_words`
    words. Null and empty texts have none and weigh 0. Ids are integers; rows without one are
    scored but never drawn. Repeated rows count and are drawn each by itself; other columns are
    ignored. An empty target weighs all buckets by the documents alone, and an empty table gives
    no rows. Scores and drawn rows are written under `folder`.
    """
    index = Buckets(buckets, max_words)
    gain = gains(bucket_counts(docs, text, index), bucket_counts(target, text, index))

    def weigh(keys: list[Any], texts: list[str]) -> list[Any]:
        found = [index.of(t) for t in texts]
        return [keys, [n for n, _ in found], [len(b) for _, b in found], [int(gain[b].sum()) for _, b in found]]

    scores = written(
        map_texts(docs.withColumn(key, F.col(key).cast("long")), key, text, weigh,
                  "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise("doc_id", seed)), f"{folder}/scores")
    long_enough = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    able = scores.where(long_enough)
    wanted = able.count() * percent // 100
    columns = ("doc_id", "n_features", "weight", "score")
    if not wanted:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    score = reached_by(able, F.col("score"), wanted)
    above = able.where(F.col("score") > score).count()
    # The complement of an id falls as the id rises.
    last = ~reached_by(able.where(F.col("score") == score), F.bitwise_not("doc_id"), wanted - above)
    drawn = long_enough & ((F.col("score") > score) | (F.col("score") == score) & (F.col("doc_id") <= last))
    ranked = numbered(scores.where(drawn).select(*columns), f"{folder}/drawn")
    # Copies of the last drawn row can be more than there is room for.
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(
        scores.where(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank")))
