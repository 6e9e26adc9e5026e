"""Compaction of the store that the streaming play ingest fills.

Every micro-batch adds files to the seasons it touches. Compaction rewrites a season into few files
in order of game and play, so that reading one game skips the others. The season is first copied
beside the store and then replaced in one overwrite. A copy that is still there when a compaction or
an ingest starts was left by a stop: the replacement is then done again before anything else, so no
play is lost and later deliveries still meet the rows stored first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.sources.ingest import PARTITION, dynamic_overwrite, path_exists

ROWS_PER_FILE = 1_000_000
ORDER = ("game_id", "play_id")


def _copy_path(store: str) -> str:
    return f"{store.rstrip('/')}.copy"


def finish_compaction(spark: SparkSession, store: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the season whose copy stands beside the store, if there is one, and empty the copy."""
    path = _copy_path(store)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return
    copy = spark.read.parquet(path)
    n = copy.count()
    if n:
        dynamic_overwrite(copy.repartitionByRange(1 + n // rows_per_file, *ORDER).sortWithinPartitions(*ORDER), store)
        spark.createDataFrame([], copy.schema).write.mode("overwrite").parquet(path)


def compact(spark: SparkSession, store: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite every season that has more files than its rows need, one season after the other.

    Run it between micro-batches. Rows, and the batch each is tagged with, stay as they are.
    """
    finish_compaction(spark, store, rows_per_file)
    for row in files_by_season(spark, store).where(F.col("files") > 1 + F.floor(F.col("stored_rows") / rows_per_file)).collect():
        season = spark.read.parquet(store).where(F.col(PARTITION).eqNullSafe(F.lit(row[PARTITION])))
        season.write.mode("overwrite").parquet(_copy_path(store))
        finish_compaction(spark, store, rows_per_file)


def files_by_season(spark: SparkSession, store: str) -> DataFrame:
    """Stored rows, data files and the most files that hold one game, per season."""
    rows = spark.read.parquet(store).select(PARTITION, "game_id", F.input_file_name().alias("file"))
    games = rows.groupBy(PARTITION, "game_id").agg(F.count_distinct("file").alias("files")).groupBy(PARTITION).agg(
        F.max("files").alias("max_files_per_game"))
    return rows.groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count_distinct("file").alias("files")).join(games, PARTITION)
