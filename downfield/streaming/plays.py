"""Streaming ingest of plays and streaming per-game offensive totals.

Fetches land as Parquet files in a folder, in fetch-time order. Each micro-batch is merged
keep-first into the season-partitioned store, whose keys are the de-duplication state kept
across batches: a re-delivered play never replaces the stored one, however late, and a late
play with a new key still lands. The merge is idempotent, so a batch replayed after a restart
from the checkpoint adds nothing, and the result does not depend on batch boundaries.

New plays are appended with the id of the batch that stored them, so each batch costs what
its rows cost. The files that batches leave are merged by `downfield.streaming.compaction`, on
demand or after every so many batches. Offensive totals are additive partial sums per (game_id, team): each batch
recomputes its partial from the plays tagged with its id and overwrites its own folder, so a
batch replayed after a crash, at any point, leaves the same totals. Means are formed when the
totals are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from downfield.operators.teams import play_flags
from downfield.schemas import KEYS, PBP
from downfield.sources import nan_to_null
from downfield.sources.ingest import append_new_rows, read_store
from downfield.functions import truncate_to_long
from downfield.streaming.compaction import compact, finish_compaction
from pyspark.sql import types as T

TOTALS_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("season", T.IntegerType()),
    *[T.StructField(c, T.LongType()) for c in (
        "redzone_attempts", "redzone_tds", "third_down_attempts", "third_down_conversions",
        "turnovers_committed", "total_offensive_yards", "total_offensive_plays",
        "offensive_explosive_plays", "offensive_successes", "epa_count")],
    T.StructField("epa_sum", T.DoubleType()),
    T.StructField("penalty_yards_committed", T.DoubleType()),
])

SUM_COLUMNS = [f.name for f in TOTALS_SCHEMA.fields if f.name not in ("game_id", "team", "season")]

BATCH_COLUMN = "_ingest_batch"


def play_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Plays landing in `landing` as a stream with the declared schema."""
    reader = spark.readStream.schema(PBP)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def partial_offense(plays: DataFrame) -> DataFrame:
    """Additive offensive totals per (game_id, team, season) of a set of plays."""
    p = play_flags(nan_to_null(plays)).where(F.col("posteam").isNotNull())
    return p.groupBy("game_id", F.col("posteam").alias("team"), "season").agg(
        F.count_if("is_redzone_attempt").alias("redzone_attempts"),
        F.count_if("is_redzone_td").alias("redzone_tds"),
        F.count_if("is_third_down_attempt").alias("third_down_attempts"),
        F.count_if("is_third_down_conversion").alias("third_down_conversions"),
        F.count_if("turnover_committed").alias("turnovers_committed"),
        F.sum(truncate_to_long("yards_gained")).alias("total_offensive_yards"),
        F.count(F.lit(1)).alias("total_offensive_plays"),
        F.count_if("is_explosive_play").alias("offensive_explosive_plays"),
        F.count_if(F.col("is_success") == 1).alias("offensive_successes"),
        F.count("epa").alias("epa_count"),
        F.sum("epa").alias("epa_sum"),
        F.sum("penalty_yards").alias("penalty_yards_committed"))


def _write_partial(spark: SparkSession, store: str, totals: str, batch_id: int) -> None:
    """Recompute this batch's partial totals from the plays it stored; overwrite its folder."""
    if read_store(spark, store, PBP) is None:
        return
    stored = spark.read.parquet(store).where(F.col(BATCH_COLUMN) == batch_id)
    partial = partial_offense(stored).select(*[f.name for f in TOTALS_SCHEMA.fields])
    partial.write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")


def start_play_ingest(spark: SparkSession, landing: str, store: str, checkpoint: str,
                      totals: str | None = None, files_per_batch: int | None = None,
                      available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Start the streaming ingest; with `totals`, also keep offensive totals per batch.

    `compact_every` merges the stored files before every so many batches. A compaction that was
    stopped half-way is finished before the first batch.
    """
    keys = KEYS["pbp"]
    finish_compaction(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if compact_every and batch_id and batch_id % compact_every == 0:
            compact(spark, store)
        append_new_rows(spark, batch, store, keys, PBP, BATCH_COLUMN, batch_id)
        if totals is not None:
            _write_partial(spark, store, totals, batch_id)

    writer = (play_stream(spark, landing, files_per_batch).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_plays_of_stream(spark: SparkSession, store: str) -> DataFrame:
    """The streamed store with the declared columns only; no rows before the first play."""
    stored = read_store(spark, store, PBP)
    return spark.createDataFrame([], PBP) if stored is None else stored.drop(BATCH_COLUMN)


def stored_by_season(plays: DataFrame) -> DataFrame:
    """Stored plays and the latest fetch among them, per season."""
    return plays.groupBy("season").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("fetched_at").alias("last_fetch"))


def offense_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The totals table in the batch job's shape: counts, summed yards and mean EPA."""
    parts = spark.read.schema(TOTALS_SCHEMA).parquet(f"{totals}/batch=*")
    t = parts.groupBy("game_id", "team").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
    return t.select(
        "game_id", "team", "redzone_attempts", "redzone_tds", "third_down_attempts",
        "third_down_conversions", "turnovers_committed",
        F.try_divide(F.col("epa_sum"), F.col("epa_count")).alias("offensive_epa_per_play"),
        "total_offensive_yards", "total_offensive_plays", "offensive_explosive_plays",
        "offensive_successes",
        F.coalesce(F.col("penalty_yards_committed"), F.lit(0.0)).alias("penalty_yards_committed"))
