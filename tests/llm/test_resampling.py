"""Importance resampling against the same draw in plain Python. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from downfield.llm import resampling
from downfield.session import run_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text, buckets, max_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    joined = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in joined]


def drawn_plainly(docs, target, percent, min_words, max_words, buckets):
    """`doc_id: (n_features, weight, score, rank)`."""
    own = {i: runs(text, buckets, max_words) for i, text in docs}
    s, t = collections.Counter(), collections.Counter()
    for _, found in own.values():
        s.update(found)
    for text in target:
        t.update(runs(text, buckets, max_words)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    scored = {}
    for i, (_, found) in own.items():
        share = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found)
        scored[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))
    able = sorted((i for i in own if own[i][0] >= min_words), key=lambda i: (-scored[i][2], i))
    ranks = {i: rank for rank, i in enumerate(able[:len(able) * percent // 100], 1)}
    return {i: (*scored[i], ranks.get(i)) for i in own}


@pytest.mark.parametrize(("percent", "min_words", "max_words", "buckets"),
                         [(10, 20, 1, 10_000), (35, 0, 2, 50), (100, 5, 3, 7)])
def test_draw_matches_plain_version(spark, percent, min_words, max_words, buckets):
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(60)] + ["Été", "x-y", "ß", "word " * 50]
    docs = [(i - 50, " ".join(rng.choice(words) for _ in range(rng.randrange(0, 60)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "?! --"), (1003, "long " * 100_000)]
    target = [None, "", *(" ".join(rng.choice(words[:20]) for _ in range(30)) for _ in range(9))]
    rows = spark.createDataFrame([(i, t, 1.5, "b") for i, t in docs],
                                 "doc_id long, text string, score double, rank string").repartition(5)
    found = resampling.resample(
        rows, spark.createDataFrame([(t,) for t in target], "text string"), run_dir(spark, "draw"),
        percent, min_words, max_words, buckets).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == drawn_plainly(
        docs, target, percent, min_words, max_words, buckets)
    assert len(found) == len(docs)


def test_repeated_rows_ties_and_missing_ids(spark):
    rows = [(None, "a b c")] * 3 + [(7, "a b c")] * 4 + [(8, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    none = spark.createDataFrame([], "text string")
    found = resampling.resample(docs, none, run_dir(spark, "draw"), percent=60, min_words=3).collect()
    assert len(found) == len(rows)
    # Three of the five rows with an id are drawn, whichever of the copies they are.
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert all(r["rank"] is None for r in found if r["doc_id"] is None)


def test_bisection_finds_the_largest_number_reached(spark):
    rng = random.Random(2)
    values = [rng.choice([-2**63, -5, 0, 0, 3, 2**62, 2**63 - 1, rng.randrange(1000)]) for _ in range(60)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 7, 30, 60):
        assert resampling.reached_by(rows, F.col("v"), wanted) == sorted(values, reverse=True)[wanted - 1]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty, run_dir(spark, "draw")).collect() == []
