"""The corpus pipeline on a small made-up corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline

COMMON = "the boat came back to town with fish and salt while people sang near a stone wall by night".split()


def test_each_stage_drops_its_own_case(spark, tmp_path):
    rng = random.Random(3)

    def prose(n=60):
        return " ".join(rng.choice(COMMON) + str(rng.randrange(40)) for _ in range(n))

    docs = {i: prose() for i in range(200)}
    junk = {i: " ".join(rng.choice(["BUY!!", "CHEAP$$", "CLICK##", "WIN%%"]) for _ in range(60)) for i in range(200, 400)}
    passage = prose(30)
    near = docs[1].split()
    near[30] = "changed"
    special = {500: docs[0].replace(" ", "\n "), 501: " ".join(near), 502: f"{prose(40)} {passage} {prose(10)}", 503: None}
    rows = [*docs.items(), *junk.items(), *special.items(), (5, docs[5])]
    # The last row is a document delivered twice.
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(10, 390)],
                          "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    left = {}
    table = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        table = corpus_pipeline.written(stage(spark, table, str(tmp_path)), str(tmp_path / f"after_{name}"))
        left[name] = sorted(r["doc_id"] for r in table.select("doc_id").collect())
        if name != "packing":
            assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good = [*range(200), 500, 501, 502]
    assert [i for i in left["quality"] if i != 503] == sorted([*good, 5])
    assert [i for i in left["exact_dedup"] if i != 503] == [i for i in good if i != 500]
    assert [i for i in left["near_dedup"] if i != 503] == [*range(200), 502]
    assert [i for i in left["decontamination"] if i != 503] == [*range(200)]
    assert left["packing"] == left["decontamination"]
