"""The operators applied to the tables of a data folder, with production settings.

`data_dir` holds `documents.parquet`, `labels.parquet`, `benchmark.parquet` and `pages.parquet`.
Vocabulary files are looked up in the folder that `TOKENIZER_DIR` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import (
    byte_pairs,
    exact_dedup,
    language,
    main_text,
    near_dedup,
    packing,
    phrase_index,
    quality,
    resampling,
    toxicity,
    url_filter,
)
from downfield.llm.frames import crc_remainder
from downfield.session import run_dir

DECISION_SCORE = 0.3
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packing_vocabulary() -> str:
    """Content of the tokenizer file that packed sequences are counted in."""
    with open(_vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _decided(scores: DataFrame, parts: int, held: int) -> DataFrame:
    return scores.select("doc_id", (crc_remainder("doc_id", parts) == held).alias("held_out"), "score",
                         (F.col("score") >= DECISION_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for measuring it."""
    docs = _table(spark, data_dir, "documents")
    reader, weights = toxicity.fit_toxicity(
        docs, _table(spark, data_dir, "labels"), crc_remainder("doc_id", 4) != 2)
    return _decided(toxicity.score_toxicity(docs, reader, weights), 4, 2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    found = phrase_index.contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
        run_dir(spark, "contamination"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(
        F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring it."""
    docs = _table(spark, data_dir, "documents")
    weights = quality.fit_quality(
        docs, _table(spark, data_dir, "labels"), crc_remainder("doc_id", 5) != 0)
    return _decided(quality.score_quality(docs, weights), 5, 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the named languages is held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(
        docs, crc_remainder("doc_id", 3) != 1, _vocabulary_file("piece_bpe_32k.model"))
    return language.identify_language(docs, model).select(
        "doc_id", (crc_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group with equal texts, from a digest index filled in two batches."""
    folder, name = run_dir(spark, "digests"), f"text_digests_{uuid.uuid4().hex}"
    return exact_dedup.deduplicate_in_batches(spark, _table(spark, data_dir, "documents"), name, folder)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs."""
    return near_dedup.near_duplicates(
        _table(spark, data_dir, "documents"), run_dir(spark, "near_duplicates"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens."""
    return packing.pack(
        _table(spark, data_dir, "documents"), packing_vocabulary(), run_dir(spark, "packing"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"), main_text.fit_blocks())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules and else by its characters."""
    return url_filter.judge(_table(spark, data_dir, "pages"), url_filter.fit(spark), URL_RULES)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn towards the benchmark texts, in order of their scores."""
    return resampling.resample(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
        run_dir(spark, "resampling"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    with open(_vocabulary_file("byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = byte_pairs.read_ranks(file.read())
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, data_dir, "documents"), tokens), tokens)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
