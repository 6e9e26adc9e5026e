"""Near-duplicate documents by b-bit MinHash.

Each text becomes its set of word pairs. Of the 128 minima of the set's hashes, 25 bands of
five form bucket keys and the low four bits of all are packed into 64 bytes. Documents that
share a bucket are candidates; their packed signatures give an estimate of the similarity,
corrected for chance agreement of four bits, and links are confirmed on the full sets.

A bucket never yields all its pairs. First every member is compared with a few members drawn
from the bucket, and confirmed against the most similar one. That joins nearly every group.
Afterwards members that are still outside the main component of a bucket are compared with the
others block by block, so a large group of copies yields few links and none is lost.
"""

from __future__ import annotations

import hashlib
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.components import connected_components
from downfield.llm.frames import map_texts, written
from downfield.llm.hashing import pair_set, stable_seed

BANDS, ROWS, MINIMA, BITS = 25, 5, 128, 4
LANES = MINIMA * BITS // 64
DRAWN = 4
# Estimates scatter by about 0.04 around a similarity of 0.8; pairs down to this are confirmed.
LEAST_ESTIMATE = 0.66
# Sets that one task compares with one another.
LEFT_BLOCK, RIGHT_BLOCK = 128, 512

_FACTORS = stable_seed(range(MINIMA)).astype(np.uint32) | np.uint32(1)
_OFFSETS = stable_seed(range(MINIMA, 2 * MINIMA)).astype(np.uint32)
_BAND = stable_seed(range(2 * MINIMA, 2 * MINIMA + ROWS)) | np.uint64(1)
_SPREAD = np.uint64(0x9FB21C651E98DF25)
_SHIFTS = np.arange(0, 64, BITS, dtype=np.uint64)

SKETCH = ("doc_id long, n_shingles long, set_digest binary, bands array<long>, "
          + ", ".join(f"sig{i} long" for i in range(LANES)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    least = np.full(MINIMA, np.iinfo(np.uint32).max, dtype=np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 256):
        block = folded[at:at + 256, None] * _FACTORS + _OFFSETS
        np.minimum(least, block.min(axis=0), out=least)
    return least.astype(np.uint64)


def _sketch(keys: list[Any], texts: list[str]) -> list[Any]:
    counts, sets, bands = [], [], []
    lanes = np.zeros((len(texts), LANES), dtype=np.uint64)
    for i, text in enumerate(texts):
        shingles = pair_set(text)
        counts.append(len(shingles))
        if not len(shingles):
            sets.append(None)
            bands.append([])
            continue
        sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
        least = minima(shingles)
        grouped = least[:BANDS * ROWS].reshape(BANDS, ROWS) * _BAND
        bands.append(np.bitwise_xor.reduce(grouped ^ (grouped >> np.uint64(29)), axis=1).view(np.int64))
        low = (least * _SPREAD) >> np.uint64(64 - BITS)
        lanes[i] = np.bitwise_or.reduce(low.reshape(LANES, -1) << _SHIFTS, axis=1)
    return [keys, counts, sets, bands, *lanes.view(np.int64).T.copy()]


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from the packed bits of two signatures, corrected for chance agreement."""
    differing = F.lit(0)
    for i in range(LANES):
        x = F.col(f"{left}.sig{i}").bitwiseXOR(F.col(f"{right}.sig{i}"))
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 2.0 ** -BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether two sketches can belong to a link: by set sizes, then by estimate."""
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b))
            & (estimated_similarity(left, right) >= LEAST_ESTIMATE - 0.8 + percent / 100))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (`a`, `b`) whose full sets overlap by `percent` of their union."""
    def check(batches):
        for batch in batches:
            ends = [batch.column(i) for i in range(4)]
            keep = []
            for left, right in zip(ends[2], ends[3], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(ends[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = (pairs.join(sets.select(F.col("rep").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("rep").alias("b"), F.col("members").alias("y")), "b"))
    return full.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def _overlaps(x: np.ndarray, values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many values of `x` each of `n` sets has; `values` are theirs, sorted, with `owners`."""
    low, high = (np.searchsorted(values, x, side=side) for side in ("left", "right"))
    found = high - low
    at = np.repeat(low - (np.cumsum(found) - found), found) + np.arange(found.sum())
    return np.bincount(owners[at], minlength=n)


def _confirm_in_blocks(left: DataFrame, right: DataFrame, sets: DataFrame, percent: int,
                       path: str) -> DataFrame:
    """Links between the `left` and `right` members (`team, rep, label`) of each team.

    A team is cut into blocks on both sides and each task compares one block with another by
    the sets themselves, so it holds a bounded number of sets and yields links, not pairs. Of a
    member's links to one label, which is one component already, the first is enough.
    """
    def counted(side: DataFrame, name: str, size: int) -> DataFrame:
        return side.groupBy("team").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    blocks = written(counted(left, "lefts", LEFT_BLOCK).join(
        counted(right, "rights", RIGHT_BLOCK), "team"), path)
    own = F.xxhash64("rep")
    x = left.join(blocks, "team").select(
        "team", F.pmod(own, F.col("lefts")).alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("rights") - 1)).alias("j"),
        F.lit(True).alias("on_left"), "rep", "label")
    y = right.join(blocks, "team").select(
        "team", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lefts") - 1)).alias("i"),
        F.pmod(own, F.col("rights")).alias("j"), F.lit(False).alias("on_left"), "rep", "label")

    def check(rows: pa.Table) -> pa.Table:
        on_left = np.array(rows.column("on_left").to_pylist())
        reps, labels = rows.column("rep").to_numpy(), rows.column("label").to_numpy()
        members = [np.frombuffer(v, dtype=np.uint64) for v in rows.column("members").to_pylist()]
        ours, theirs = np.flatnonzero(on_left), np.flatnonzero(~on_left)
        links: list[tuple[int, int]] = []
        if len(ours) and len(theirs):
            sizes = np.array([len(members[i]) for i in theirs])
            values = np.concatenate([members[i] for i in theirs])
            order = np.argsort(values)
            values, owners = values[order], np.repeat(np.arange(len(theirs)), sizes)[order]
            for i in ours:
                both = _overlaps(members[i], values, owners, len(theirs))
                alike = theirs[100 * both >= percent * (len(members[i]) + sizes - both)]
                alike = alike[labels[alike] != labels[i]]
                first = np.unique(labels[alike], return_index=True)[1]
                links += [(int(reps[i]), int(r)) for r in reps[alike[first]]]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([y for _, y in links], pa.int64())})

    return (x.unionByName(y).join(sets, "rep").groupBy("team", "i", "j")
            .applyInArrow(check, "a long, b long"))


def _full_sets(keys: list[Any], texts: list[str]) -> list[Any]:
    return [keys, [pair_set(t).tobytes() for t in texts]]


def near_duplicates(docs: DataFrame, folder: str, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose word-pair sets overlap by at least `percent` of their union.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (smallest id reachable
    over links, itself included) and `kept` (it is that smallest id). Words are runs of anything
    but white space, A-Z lower-cased; a text of one word is one shingle. Null, empty and blank
    texts have no shingles and are linked with nothing, each is kept. Rows that repeat an id are
    one document delivered several times and get the same answer; documents without an id can't
    be named in a link and are kept. Other columns are ignored. An empty table gives no rows.
    Steps are written under `folder`.
    """
    sketches = written(map_texts(docs, key, text, _sketch, SKETCH), f"{folder}/sketches")
    lanes = [f"sig{i}" for i in range(LANES)]
    named = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one candidate from here on, however many documents share them.
    reps = written(named.groupBy("set_digest").agg(
        F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", *lanes))),
        f"{folder}/sets")
    banded = reps.select("rep", F.posexplode("bands").alias("band", "bucket"))
    drawn = [F.min_by("rep", F.xxhash64("rep", "band", F.lit(i))).alias(f"hub{i}") for i in range(DRAWN)]
    buckets = written(banded.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("size"), *drawn)
                      .where("size > 1"), f"{folder}/buckets")
    shared = written(banded.join(buckets, ["band", "bucket"]), f"{folder}/shared")

    # Word-pair sets of every document that shares a bucket, for confirming links.
    involved = shared.select(F.col("rep").alias("doc_id")).distinct()
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("body")).join(
        involved, "doc_id", "left_semi")
    sets = written(map_texts(texts, "doc_id", "body", _full_sets, "rep long, members binary")
                   .dropDuplicates(["rep"]), f"{folder}/members")
    small = reps.select("rep", "n_shingles", *lanes)

    hubs = F.explode(F.array_distinct(F.array(*(f"hub{i}" for i in range(DRAWN)))))
    pairs = (shared.select(F.col("rep").alias("a"), hubs.alias("b")).where("a <> b").distinct())
    scored = (pairs.join(small.alias("x"), F.col("a") == F.col("x.rep"))
              .join(small.alias("y"), F.col("b") == F.col("y.rep")).where(_alike("x", "y", percent))
              .select("a", "b", estimated_similarity("x", "y").alias("estimate")))
    best = written(scored.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b")),
                   f"{folder}/best")
    links = written(_confirm(best, sets, percent), f"{folder}/confirmed")
    joined = written(connected_components(links, f"{folder}/joined"), f"{folder}/labels")

    # Members that their bucket's main component has not taken in: each is compared with all of
    # that component and with the other such members of the bucket.
    labelled = written(shared.select("band", "bucket", "rep").join(
        joined.withColumnRenamed("node", "rep"), "rep", "left").select(
        "band", "bucket", "rep", F.coalesce("component", "rep").alias("label")), f"{folder}/labelled")
    mixed = written(labelled.groupBy("band", "bucket", "label").count().groupBy("band", "bucket").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"),
        F.count(F.lit(1)).alias("labels")).where("labels > 1"), f"{folder}/mixed")
    apart = written(labelled.join(mixed, ["band", "bucket"]).where("label <> main"), f"{folder}/apart")
    to_main = apart.select(F.col("main").alias("team"), "rep", "label").distinct()
    mains = labelled.select(F.col("label").alias("team"), "rep", "label").distinct().join(
        apart.select(F.col("main").alias("team")).distinct(), "team", "left_semi")
    among = apart.where("labels > 2").select(F.xxhash64("band", "bucket").alias("team"), "rep", "label")
    rest = (_confirm_in_blocks(to_main, mains, sets, percent, f"{folder}/to_main")
            .unionByName(_confirm_in_blocks(among, among, sets, percent, f"{folder}/among")))
    final = connected_components(links.unionByName(rest), f"{folder}/final")

    named_sets = written(reps.select("set_digest", "rep").join(
        final.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_digest", F.coalesce("component", "rep").alias("component")), f"{folder}/components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_digest").join(named_sets, "set_digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
