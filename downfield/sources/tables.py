"""Scans of the feed tables.

A landed table holds every delivery of every key: a key can arrive in several fetches and a
fetch can deliver a row twice. The *stored* row of a key is the one with the earliest
`fetched_at` (the store keeps what it saw first). `keep_first` resolves it with a ranked
window whose top-1 filter Spark turns into a window group limit; `keep_latest` is the upsert
view where the newest fetch wins.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downfield.schemas import FETCH_TIME, KEYS, SCHEMAS

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir` (any Hadoop-compatible URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check that every declared column exists, cast it to its declared type, keep extras.

    Text in a number column that is no number becomes NULL.

    Declared columns come first in declared order; undeclared columns pass through after them.
    Column names are compared exactly, so names differing only in case are rejected.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: missing declared columns {missing}")
    lowered = {}
    for col_name in present:
        other = lowered.setdefault(col_name.lower(), col_name)
        if other != col_name:
            raise ValueError(f"{name}: columns {other!r} and {col_name!r} differ only in case")
    declared = {f.name for f in schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if present[field.name] != field.dataType:
            text = isinstance(present[field.name], T.StringType) and isinstance(field.dataType, T.NumericType)
            c = c.try_cast(field.dataType) if text else c.cast(field.dataType)
        cols.append(c.alias(field.name))
    cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of feed `name`."""
    return spark.createDataFrame([], SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str,
               missing_ok: bool = False) -> DataFrame | None:
    """Read one landed Parquet table and conform it to its declared schema.

    An absent table gives None when `missing_ok`, otherwise the read error propagates; errors
    other than absence always propagate.
    """
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return conform(df, SCHEMAS[name], name) if name in SCHEMAS else df


def scan_named_tables(spark: SparkSession, data_dir: str,
                      names: Iterable[str]) -> dict[str, DataFrame]:
    """Load several optional tables by name.

    One that is absent or can't be read is reported in the log and becomes empty with its declared
    schema.
    """
    out = {}
    for name in names:
        try:
            out[name] = read_table(spark, data_dir, name)
        except (PySparkException, Py4JJavaError, ValueError) as error:
            log.warning("optional table %s is taken as empty: %s", name, str(error).splitlines()[0])
            out[name] = empty_table(spark, name)
    return out


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace floating NaN by NULL, so NaN means missing as in the feeds' source tools."""
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (cols if cols is not None else df.columns) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in targets})


def _ranked_first(df: DataFrame, keys: Sequence[str], order: Column,
                  cluster_by: Sequence[str] | None) -> DataFrame:
    # Dealt by key, or by a prefix of it, before any sorting: most keys have one delivery, so ranking
    # them before the shuffle too would sort, and for large tables spill, all rows a second time.
    # With a prefix, later operators grouped by it (games, team-games) reuse this exchange.
    df = df.repartition(*(cluster_by or keys))
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_delivery_rank", F.row_number().over(w))
              .where(F.col("_delivery_rank") == 1)
              .drop("_delivery_rank"))


def keep_first(df: DataFrame, keys: Sequence[str], order: str | Column = FETCH_TIME,
               cluster_by: Sequence[str] | None = None) -> DataFrame:
    """The stored row of every key: the delivery with the earliest `order` value.

    NULL key parts form one group, so they match each other. Deliveries equal in key and
    fetch time are identical, so any of them may be kept.
    """
    order = F.col(order) if isinstance(order, str) else order
    return _ranked_first(df, keys, order.asc_nulls_last(), cluster_by)


def keep_latest(df: DataFrame, keys: Sequence[str], order: str = FETCH_TIME,
                cluster_by: Sequence[str] | None = None) -> DataFrame:
    """The newest delivery of every key (upsert semantics)."""
    return _ranked_first(df, keys, F.col(order).desc_nulls_last(), cluster_by)


def stored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored schedule rows: one per `game_id`."""
    return keep_first(read_table(spark, data_dir, "schedules"), KEYS["schedules"])


def stored_player_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly statistics: one row per player, season and week."""
    return keep_first(read_table(spark, data_dir, "weekly_stats"), KEYS["weekly_stats"])


def stored_plays(spark: SparkSession, data_dir: str, nan_as_null: bool = True,
                 cluster_by: Sequence[str] | None = ("game_id",)) -> DataFrame:
    """Stored plays: one row per (game_id, play_id), partitioned by game.

    With `nan_as_null`, floating NaN (as in `epa`) becomes NULL.
    """
    plays = keep_first(read_table(spark, data_dir, "pbp"), KEYS["pbp"], cluster_by=cluster_by)
    return nan_to_null(plays) if nan_as_null else plays


def scan_season_range(df: DataFrame, first_season: int, last_season: int) -> DataFrame:
    """Rows whose season lies in [first_season, last_season]; absent seasons add nothing.

    On a table partitioned by season the predicate prunes partitions; on a flat file it is
    pushed to the Parquet reader as a row-group filter.
    """
    return df.where(F.col("season").between(first_season, last_season))
