"""From raw documents to packed training sequences, as a fixed order of stages.

Each stage takes the rows that the one before it kept and is written before the next one starts,
so a run that loses machines repeats at most one stage. Missing texts count as empty. Rows without an
id pass every filter that works by id, and are packed like all others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from downfield.llm import exact_dedup, near_dedup, packing, phrase_index, quality, queries
from downfield.llm.frames import crc_remainder, written
from downfield.session import run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of `docs` whose `doc_id` is not among `dropped`."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    weights = quality.fit_quality(docs, labels, crc_remainder("doc_id", 5) != 0)
    return quality.keep_good(docs, weights, queries.DECISION_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group with equal texts, once even if it was delivered twice."""
    found = exact_dedup.deduplicate(
        spark, docs, f"text_digests_{uuid.uuid4().hex}", run_dir(spark, "digests"))
    return _without(docs, found.where("NOT kept")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    found = near_dedup.near_duplicates(docs, run_dir(spark, "near_duplicates"))
    return _without(docs, found.where("NOT kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = phrase_index.contamination(docs, items, run_dir(spark, "contamination"))
    return _without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack(docs, queries.packing_vocabulary(), run_dir(spark, "packing"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
