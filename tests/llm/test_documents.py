"""The document operators against plain Python versions of what they compute.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from downfield.llm import exact_dedup, near_dedup, phrase_index
from downfield.session import run_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sample_texts() -> list[str | None]:
    """Odd texts, copies, and a large group of near copies with very different edits."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "a a a a a", "é É ß", "x" * 5000]
    for i in range(90):
        copy = list(base)
        for _ in range(i % 18):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    for _ in range(30):
        texts.append(" ".join(rng.choice(words) for _ in range(rng.randrange(3, 80))))
    texts += [texts[12], texts[12].replace(" ", " \n"), " ".join(words * 30)]
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(sample_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    extra = [(i, t, "x", 1) for i, t in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, term string, count int").repartition(5)


def test_near_duplicates_match_all_pairs(spark, docs, rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({*zip(words, words[1:])} if len(words) > 1 else {(w,) for w in words})
    part = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, run_dir(spark, "t")).collect()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(sets[i]), part[i]) for i, _ in rows}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_exact_duplicates_match_grouping_and_later_batches_add_only_new_texts(spark, docs, rows):
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    name, path = f"digests_{uuid.uuid4().hex}", run_dir(spark, "t")
    assert {tuple(r) for r in exact_dedup.deduplicate(spark, docs, name, path, 4).collect()} == want

    later = spark.createDataFrame([(900, "one"), (901, "new"), (902, "new"), (None, "lone")],
                                  "doc_id long, text string")
    got = exact_dedup.deduplicate(spark, later, name, path, 4).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in got} == {
        (900, 3, False), (901, 901, True), (902, 901, False), (None, None, True)}
    assert spark.table(name).count() == len(groups) + 2


def test_batches_of_one_table_give_the_same_groups(spark, docs):
    extra = spark.createDataFrame([(None, "lone"), (None, "one"), (3, "one")], "doc_id long, text string")
    every = docs.select(F.col("doc_id").cast("long"), "text").union(extra)
    at_once = exact_dedup.deduplicate(spark, every, f"d_{uuid.uuid4().hex}", run_dir(spark, "t"), 4)
    name = f"d_{uuid.uuid4().hex}"
    in_parts = exact_dedup.deduplicate_in_batches(spark, every, name, run_dir(spark, "t"), batches=4, buckets=4)
    assert sorted(map(str, in_parts.collect())) == sorted(map(str, at_once.collect()))
    assert spark.table(name).count() == at_once.select("text_sha256").distinct().count()
    none = exact_dedup.deduplicate_in_batches(spark, every.limit(0), f"d_{uuid.uuid4().hex}", run_dir(spark, "t"))
    assert none.count() == 0


def test_contamination_matches_window_search(spark, docs, rows):
    source = dict(rows)[20].split()
    items = [(1, " ".join(source[5:30])), (2, " ".join(source[40:46])), (3, None), (4, "?!"),
             (5, "a A a"), (10, " ".join(source[5:30])), (6, "never seen anywhere")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[at:at + 10])].add(str(item))
    want = {}
    for i, text in rows:
        words = pattern.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= {*range(at, at + len(window))}
                    found |= ids
        want[i] = (len(words), len(hit), sorted(found), bool(hit))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = phrase_index.contamination(docs, table, run_dir(spark, "t")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in got} == want
    assert sum(w[3] for w in want.values()) > 5


def test_a_passage_that_all_items_share(spark):
    passage = "please answer the question below in one short and simple sentence"
    items = spark.createDataFrame([(i, f"{passage} number {i}") for i in range(3000)], "item_id long, text string")
    rows = [(i, f"so {passage}" if i % 2 else "nothing of the kind") for i in range(40)]
    got = phrase_index.contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), items, run_dir(spark, "t")).collect()
    every = sorted(map(str, range(3000)))
    assert all((r["item_ids"], r["n_hit"]) == ((every, 11) if r["doc_id"] % 2 else ([], 0)) for r in got)


def test_contamination_of_documents_delivered_several_times(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(1, f"so {passage} end"), (1, f"so {passage} end"), (2, f"{passage} end"),
            (2, "one other two"), (2, "ten one"), (3, "one"), (3, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = phrase_index.contamination(docs, items, run_dir(spark, "t")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["contaminated"]) for r in got) == [
        (1, 12, 10, True), (1, 12, 10, True), (2, 2, 0, False), (2, 3, 0, False), (2, 11, 10, True),
        (3, 1, 0, False), (3, 1, 0, False)]


def test_proximity_matches_allow_a_shifted_word(spark):
    docs = spark.createDataFrame([(1, "red x x fox"), (2, "red x fox"), (3, "fox red"), (4, "red")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "red x fox")], "item_id long, text string")
    index = phrase_index.build_index(docs, run_dir(spark, "t"))
    found = phrase_index.proximity_matches(index, items.withColumn("text", F.lit("red fox")), 1)
    assert {(r["doc_id"], r["shift"]) for r in found.collect()} == {(2, 1)}
    found = phrase_index.proximity_matches(index, items.withColumn("text", F.lit("red fox")), 2)
    assert {(r["doc_id"], r["shift"]) for r in found.collect()} == {(1, 2), (2, 1), (3, -2)}


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.near_duplicates(none, run_dir(spark, "t")).count() == 0
    assert exact_dedup.deduplicate(spark, none, f"d_{uuid.uuid4().hex}", run_dir(spark, "t"), 4).count() == 0
    assert phrase_index.contamination(none, items, run_dir(spark, "t")).count() == 0
    assert phrase_index.contamination(docs, items, run_dir(spark, "t")).where("contaminated").count() == 0
