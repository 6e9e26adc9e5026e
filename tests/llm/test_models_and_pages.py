"""Models by what they get right on held-out rows, packing by its rules, pages by hand.

All texts, urls and captures here are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from downfield.llm import language, main_text, packing, quality, revisits, toxicity, url_filter
from downfield.llm.queries import packing_vocabulary
from downfield.session import run_dir

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"))


@pytest.fixture(scope="module")
def labelled(spark):
    """Short texts of common words; some shout, some hold a rude word, in disguise at times."""
    rng = random.Random(3)
    common = "the boat came back to town with fish and salt while people sang near a stone wall".split()
    rude = ["moron", "m0ron", "m o r o n", "moooron", "idiot", "id1ot", "i.d.i.o.t"]
    docs, labels = [], []
    for i in range(600):
        words = [rng.choice(common) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(rude[:5:4] if i % 2 else rude)
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 0), int(i % 5 == 0)))
    docs += [(1000, None), (1001, ""), (1002, "?" * 9)]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def accuracy(scores, labels, name):
    rows = scores.join(labels, "doc_id").where(F.col("doc_id") % 4 == 1)
    return rows.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col(name)).cast("int"))).first()[0]


def test_quality_on_held_out_rows(labelled):
    docs, labels = labelled
    weights = quality.fit_quality(docs, labels, F.col("doc_id") % 4 != 1)
    scores = quality.score_quality(docs, weights)
    assert accuracy(scores, labels, "quality") > 0.97
    assert scores.where("score BETWEEN 0 AND 1").count() == docs.count()
    kept = quality.keep_good(docs.withColumn("score", F.lit("x")), weights, 0.3)
    assert kept.columns == ["doc_id", "text", "score"] and 350 < kept.count() < 450


def test_toxicity_reads_disguised_words(labelled):
    docs, labels = labelled
    reader, weights = toxicity.fit_toxicity(docs, labels, F.col("doc_id") % 4 != 1)
    assert accuracy(toxicity.score_toxicity(docs, reader, weights), labels, "toxic") > 0.95
    assert reader.plain("A m0r0n, an i d i o t!") == "a moron an idiot!" or "idiot" in reader.plain("i d i o t")
    assert reader.plain("Salt and FISH.") == "salt and fish."


def test_toxicity_reads_look_alikes_at_word_edges_and_doubled_letters(labelled):
    reader = toxicity.Reader(toxicity.character_model(toxicity.count_trigrams(labelled[0])))
    # Made-up disguises of rude words.
    sent = {"a$$": "ass", "ass!": "ass", "worthle55,": "worthless", "(lown": "clown", "los\u20acr": "loser",
            "!diot!!": "idiot", "idiiot": "idiot", "morron": "moron", "stuupid": "stupid"}
    for disguised, meant in sent.items():
        found = reader.features(f"you {disguised} there")
        assert np.isin(reader.features(meant), found).all(), disguised
    assert reader.plain("All good, the butter fell.") == "all good, the butter fell."


def test_language_on_held_out_rows(spark):
    said = {"en": "the house stands near the river and the old mill", "fr": "la maison est près de la rivière"
            " et du vieux moulin", "de": "das haus steht nahe dem fluss und der alten mühle"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(said[k].split(), k=12)), k) for i in range(40) for k in said]
    rows = [(i, t, k) for i, (_, t, k) in enumerate(rows)] + [(900, None, "en"), (901, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.fit_languages(docs, F.col("doc_id") % 4 != 1, path)
    got = {r["doc_id"]: r for r in language.identify_language(docs, model).collect()}
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"
    assert np.mean([got[i]["lang_pred"] == k for i, _, k in rows if i % 4 == 1 and i < 900]) > 0.97


def test_forward_pass_sums_all_segmentations():
    chances = np.array([[0.3], [0.2], [0.4], [0.05], [0.0]])
    model = language.PieceModel(["a", "ab", "b"], ["x"], chances)
    # ab: a+b or ab; ba: b+a; c is no piece.
    assert np.allclose(np.exp(model.word_scores(["ab", "ba", "c"]))[:, 0], [0.3 * 0.4 + 0.2, 0.12, 0.05])
    assert np.isclose(model.word_scores(["a" * 900])[0, 0], 900 * np.log(0.3))
    long = language.PieceModel(["a", "a" * 12], ["x"], np.array([[0.1], [0.5], [0.05], [0.0]]))
    assert np.isclose(np.exp(long.word_scores(["a" * 13])[0, 0]), 2 * 0.1 * 0.5 + 0.1 ** 13)
    pieces = language.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert max(map(len, pieces)) > 8


def test_packing_places_every_token_once(spark):
    rng = random.Random(2)
    texts = [None, "", "One, two.", "it's <|endoftext|> x", "word " * 300]
    texts += [" ".join(f"n{rng.randrange(999)}" for _ in range(rng.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rank", F.lit(1))
    tokenizer = Tokenizer.from_str(packing_vocabulary())
    rows = packing.pack(docs, packing_vocabulary(), run_dir(spark, "t"), size=128).collect()
    filled = collections.defaultdict(list)
    for row in rows:
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0]
        run = np.array(ids[row["start"]:row["start"] + row["length"]], dtype="<u4")
        assert row["start"] == 128 * row["piece"] and zlib.crc32(run.tobytes()) == row["ids_crc32"]
        filled[row["sequence_id"]].append((row["offset"], row["offset"] + row["length"]))
    for runs in filled.values():
        runs.sort()
        assert [0, *(end for _, end in runs)] == [*(start for start, _ in runs), runs[-1][1]]
        assert runs[-1][1] <= 128
    assert {r["doc_id"] for r in rows} == {*range(len(texts))}
    rooms: list[int] = []
    for length in sorted((r["length"] for r in rows), reverse=True):
        fits = next((i for i, room in enumerate(rooms) if room >= length), None)
        if fits is None:
            rooms.append(128 - length)
        else:
            rooms[fits] -= length
    assert len(filled) <= len(rooms)


def test_remembered_parts_give_the_tokenizers_own_ids(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 40)
    tokenizer, tokens = Tokenizer.from_str(packing_vocabulary()), packing.Tokens(packing_vocabulary())
    rng = random.Random(4)
    # Made-up fragments around the places where a text is cut.
    parts = ["a", "Z\u00e9", "\u00d7", "'s", "'", packing.FENCE, "\u2026", ".", "***", "<|endoftext|>", "]", ">",
             "\u0338", "\u0301", " ", "\n", "\u00a0", "9", "don't"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    for at in range(0, len(texts), 5):
        for text, ids in zip(texts[at:at + 5], tokens.encode(texts[at:at + 5]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_fullest_combination_matches_search_of_all():
    rng = random.Random(1)
    for _ in range(50):
        lengths = [rng.randrange(1, 30) for _ in range(8)]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= 60}
        assert sum(packing.fullest(collections.Counter(lengths), 60)) == max(sums)


def test_main_text_of_pages(spark):
    page = ("<title>T</title><nav><a href=/>Home</a></nav><div class=ad>Buy a lamp now</div><article>"
            "<h1>Herons &amp; owls</h1><p>Two\n nests.<br>Here<script>'</p>'</script><p>Bye"
            "<section class='comments'>First!</section></article><footer>(c)</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<!-- open"), (None, "w", "")],
                                  "page_id long, url string, html string")
    got = main_text.extract_main_text(pages, main_text.fit_blocks()).collect()
    assert {(r["page_id"], r["url"], r["text"], r["n_chars"]) for r in got} == {
        (1, "u", "Herons & owls\nTwo nests. Here\nBye", 33), (2, None, "", 0), (3, "v", "", 0), (None, "w", "", 0)}


def test_main_text_inside_named_wrappers_and_after_an_open_head():
    tree = main_text.fit_blocks()
    told = "The ferry to the island runs again from Monday, after a winter of repairs to the pier and engine."
    story = f"<article><h1>Ferry</h1><p>{told}</p></article>"
    comments = "<div id=comments><article class=comment-body><p>I took it and it was fine.</p></article></div>"
    for page in (f"<body class='no-sidebar'>{story}", f"<html class=has-menu><body class='sidebar'>{story}",
                 f"<div class='content with-sidebar'>{story}</div>", f"<div class='widget'>{story}</div>{comments}",
                 f"<head><title>T</title><meta charset=utf-8><body>{story}", f"<head><title>T</title>{story}",
                 f"<main class='search'>{story}{comments}</main><div class=site-footer>All rights reserved</div>"):
        assert main_text.main_text(page, tree) == f"Ferry\n{told}", page
    assert main_text.main_text(f"<div class='page-with-sidebar'><p>{told}</p></div>", tree) == told


def test_url_rules_and_model(spark):
    urls = ["http://a.EXAMPLE.net/en/1?q#f", "http://a.example.net/fr/", "http://example.net", None, "no scheme/x",
            "https://www.example.com/de/1", "http://xnet/", "https://free-casino-bets.example.com/en/4",
            "https://stories.example.com/en/4", "http://h/" + "a" * 50_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit(0))
    got = [r for r in url_filter.judge(pages, url_filter.fit(spark), RULES).orderBy("page_id").collect()]
    assert [r["rule"] for r in got] == ["example.net/en/", "net/", None, None, None, "example.com/de/", *[None] * 4]
    assert (got[0]["host"], got[0]["path"]) == ("a.example.net", "/en/1")
    assert [(r["host"], r["path"]) for r in got[2:5]] == [("example.net", ""), ("", ""), ("", "")]
    assert [got[i]["verdict"] for i in (0, 1, 5, 7, 8)] == ["allow", "block", "block", "block", "allow"]


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hours):
        return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hours)

    rows = [
        (1, "http://A.org/x#f", at(0), 200, {"ETag": "a", "Content-Length": "9", "Age": "1"}, "old"),
        (2, "https://a.org/x?utm_source=q", at(30), 200, {"ETag": 'b', "Content-Length": "5"}, "new"),
        (3, "http://a.org/x", at(20), 304, {"etag": "W/a", "Content-Length": "0", "Age": "7"}, None),
        (4, "http://a.org/x", at(90), 304, {"etag": "a"}, None),
        (5, "http://a.org/x", at(30), 304, None, None),
        (6, "http://a.org/y", at(90), 304, {}, None), (7, None, at(9), 304, None, None),
    ]
    captures = spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp, status int, "
                                           "headers map<string,string>, body string")
    got = {r["capture_id"]: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r["source_id"], r["outcome"], r["body"]) for i, r in got.items()} == {
        3: (1, "resolved", "old"), 4: (2, "mismatch", None), 5: (1, "unverified", "old"),
        6: (None, "orphan", None), 7: (None, "orphan", None)}
    assert got[3]["headers"] == {"etag": "W/a", "content-length": "9", "age": "7"}
