"""Exact deduplication against a persistent digest index.

The index is a table with one row per distinct text: its digest, the id that represents it and
how many rows first brought it. It is bucketed and sorted by digest, so a new batch finds the
digests it does not yet hold by a sort-merge anti-join that leaves the index in place, and only
those are appended.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.frames import written

BUCKETS = 64


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text after turning each run of white space into one space; null is empty."""
    plain = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sha2(F.regexp_replace(plain, r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    return docs.select(F.col(key).alias("doc_id"), text_digest(text).alias("text_sha256"))


def append_new(spark: SparkSession, batch: DataFrame, index: str, path: str,
               buckets: int = BUCKETS) -> None:
    """Add the digests of `batch` (`doc_id`, `text_sha256`) that table `index` lacks.

    The table is created at `path` on first use. Copies within the batch are counted before
    they are shuffled, so a text that fills a third of the batch costs one row per task.
    """
    groups = batch.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    if spark.catalog.tableExists(index):
        groups = groups.join(spark.table(index).select("text_sha256").hint("merge"),
                             "text_sha256", "left_anti")
    (groups.repartition(buckets, "text_sha256").write.mode("append").format("parquet")
     .option("path", path).bucketBy(buckets, "text_sha256").sortBy("text_sha256")
     .saveAsTable(index))


def deduplicate(spark: SparkSession, docs: DataFrame, index: str, path: str,
                buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `docs` to the index and say for every row which row stands for its text.

    Returns `doc_id, keep_id, group_size, kept, text_sha256`, one row per input row. `keep_id`
    is the smallest id of the batch that first brought the text and `group_size` the number of
    its rows there; a text known from an earlier batch has no kept row in this one. Null and
    empty texts are equal. Rows that repeat the kept id with the same text are one document
    delivered twice and are all marked kept; rows without an id are kept only if every copy
    lacks one. Other columns are ignored. An empty batch adds nothing and returns no rows.
    """
    batch = digests(docs, key, text)
    append_new(spark, batch, index, path, buckets)
    # The index files are read as plain Parquet here: both sides are then exchanged, which lets
    # adaptive execution split a digest that many rows share.
    known = spark.read.schema(spark.table(index).schema).parquet(path)
    return (batch.join(known, "text_sha256", "left")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def deduplicate_in_batches(spark: SparkSession, docs: DataFrame, index: str, folder: str, batches: int = 2,
                           buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`deduplicate` for a table that arrives, or is worked off, in batches of rising ids.

    Every text is hashed once, and the digests are written under `folder`. Each batch but the first
    is compared with the index that the ones before it left, so the first row by id stands for its
    text. `group_size` counts the rows of all batches. Null ids come with the first batch.
    """
    found = written(digests(docs, key, text), f"{folder}/digests")
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(found.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or ()))
    for since, upto in itertools.pairwise([None, *cuts, None]):
        batch = found
        if since is not None:
            batch = batch.where(F.col("doc_id") > since)
        if upto is not None:
            batch = batch.where((F.col("doc_id") <= upto) | F.col("doc_id").isNull() & F.lit(since is None))
        append_new(spark, batch, index, f"{folder}/index", buckets)
    known = spark.read.schema(spark.table(index).schema).parquet(f"{folder}/index").drop("group_size")
    sizes = found.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
    return (found.join(known.join(sizes, "text_sha256"), "text_sha256", "left")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
