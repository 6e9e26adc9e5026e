"""Which games rest on incomplete data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _players(rows: DataFrame, team: str, name: str) -> DataFrame:
    """Different players per season, week and team."""
    return rows.groupBy("season", "week", F.col(team).alias("team")).agg(F.count_distinct("player_id").alias(name))


def missing_game_data(games: DataFrame, plays: DataFrame, weekly: DataFrame, snaps: DataFrame,
                      extras: DataFrame) -> DataFrame:
    """Games without a result, plays, extras, or players or snap counts of a side, with what they have.

    Rows of every fetch count, each play and player once. Complete games are absent.
    """
    def of_side(rows: DataFrame, counts: DataFrame, side: str, found: str) -> DataFrame:
        given = counts.select("season", "week", F.col("team").alias(f"{side}_team"),
                              F.col(counts.columns[-1]).alias(f"{side}_{found}"))
        return rows.join(given, ["season", "week", f"{side}_team"], "left")

    rows = games.select("game_id", "season", "week", "home_team", "away_team", (
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).alias("has_result"))
    rows = rows.join(plays.groupBy("game_id").agg(F.count_distinct("play_id").alias("plays")), "game_id", "left")
    for counts, found in ((_players(weekly, "recent_team", "n"), "players"), (_players(snaps, "team", "n"), "snap_players")):
        rows = of_side(of_side(rows, counts, "home", found), counts, "away", found)
    keys = ["game_id", "season", "week"]
    rows = rows.join(extras.select(*keys).distinct().withColumn("has_extras", F.lit(True)), keys, "left")
    counted = ("plays", "home_players", "away_players", "home_snap_players", "away_snap_players")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in counted} | {
        "has_extras": F.coalesce("has_extras", F.lit(False))})
    lacking: Column = reduce(Column.__or__, (F.col(c) == 0 for c in counted), ~F.col("has_result") | ~F.col("has_extras"))
    return rows.where(lacking).select(*keys, "has_result", *counted, "has_extras")
