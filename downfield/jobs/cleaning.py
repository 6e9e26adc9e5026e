"""Cleaning, profiling and scanning jobs over the stored tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.jobs.teams import STORED_GAMES_SQL, STORED_PLAYS_SQL
from downfield.operators import cleaning as C
from downfield.operators.completeness import missing_game_data as missing_data
from downfield.operators.reshape import union_seasons
from downfield.schemas import PBP
from downfield.session import run_dir
from downfield.sources import (keep_first, keep_latest, read_table, scan_named_tables, scan_season_range,
                               stored_games, stored_player_weeks, stored_plays)
from downfield.sources.sinks import sink_table

SEASONS_AT_A_TIME = 8

OUTDOOR_SQL = STORED_GAMES_SQL + """,
flagged AS (SELECT *, coalesce(roof IN ('Dome', 'Retr. Roof-Closed'), false) AS indoor
            FROM stored_games),
medians AS (
  SELECT season,
         median(temp) FILTER (WHERE NOT indoor) AS temp_median,
         median(wind) FILTER (WHERE NOT indoor) AS wind_median,
         CAST(count_if(NOT indoor) AS BIGINT) AS outdoor_games
  FROM flagged GROUP BY season
)"""

OUTDOOR_WEATHER_MEDIANS_SQL = "WITH " + OUTDOOR_SQL + "\nSELECT * FROM medians\n"

CLEAN_SCHEDULES_SQL = "WITH " + OUTDOOR_SQL + """
SELECT f.game_id, f.season, f.game_type, f.week, CAST(f.gameday AS DATE) AS gameday, f.weekday,
       f.gametime, f.away_team, f.away_score, f.home_team, f.home_score, f.location, f.total,
       CAST(trunc(coalesce(f.overtime, 0)) AS INTEGER) AS overtime, f.old_game_id,
       f.away_rest, f.home_rest, f.away_moneyline, f.home_moneyline, f.spread_line,
       f.away_spread_odds, f.home_spread_odds, f.total_line, f.total_under_odds,
       f.total_over_odds, f.div_game, f.roof, coalesce(f.surface, 'Unknown') AS surface,
       CASE WHEN f.indoor THEN coalesce(f.temp, 0) ELSE coalesce(f.temp, m.temp_median) END AS temp,
       CASE WHEN f.indoor THEN coalesce(f.wind, 0) ELSE coalesce(f.wind, m.wind_median) END AS wind,
       f.stadium_id, f.stadium, f.referee, f.fetched_at
FROM flagged f JOIN medians m USING (season)
"""

CLEAN_WEEKLY_STATS_SQL = """
SELECT * REPLACE (coalesce(passing_epa, 0) AS passing_epa, coalesce(pacr, 0) AS pacr,
                  coalesce(dakota, 0) AS dakota, coalesce(rushing_epa, 0) AS rushing_epa,
                  coalesce(receiving_epa, 0) AS receiving_epa, coalesce(racr, 0) AS racr,
                  coalesce(target_share, 0) AS target_share,
                  coalesce(air_yards_share, 0) AS air_yards_share, coalesce(wopr, 0) AS wopr)
FROM weekly_stats
QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY fetched_at) = 1
"""


def _profile_sql() -> str:
    parts = []
    for f in PBP.fields:
        nn = f'"{f.name}" IS NOT NULL'
        if f.dataType.typeName() == "double":
            nn += f' AND NOT isnan("{f.name}")'
        parts.append(f"SELECT season, '{f.name}' AS column_name, "
                     f"CAST(count_if({nn}) AS BIGINT) AS non_null FROM raw_plays GROUP BY season")
    return ("WITH raw_plays AS (SELECT * FROM pbp QUALIFY row_number() OVER "
            "(PARTITION BY game_id, play_id ORDER BY fetched_at) = 1),\nprof AS (\n"
            + "\nUNION ALL\n".join(parts)
            + "\n)\nSELECT season, column_name, non_null, non_null = 0 AS is_empty FROM prof\n")


PLAY_COLUMN_PROFILE_SQL = _profile_sql()

SEASON_RANGE_SCAN_SQL = """
SELECT * FROM pbp WHERE season BETWEEN 2015 AND 2020
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY fetched_at) = 1
"""

UNLANDED_CORRECTIONS_SQL = """
WITH s AS (SELECT * FROM schedules QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) = 1),
l AS (SELECT * FROM schedules QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1)
SELECT s.game_id, s.season, s.week, s.home_score AS stored_home_score,
       s.away_score AS stored_away_score, l.home_score AS latest_home_score,
       l.away_score AS latest_away_score, s.fetched_at AS stored_fetched_at,
       l.fetched_at AS latest_fetched_at
FROM s JOIN l USING (game_id)
WHERE s.home_score IS DISTINCT FROM l.home_score OR s.away_score IS DISTINCT FROM l.away_score
   OR s.total IS DISTINCT FROM l.total
"""


def outdoor_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-season outdoor temperature and wind medians."""
    return C.outdoor_weather_medians(stored_games(spark, data_dir))


def approx_outdoor_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season outdoor medians from a bounded-memory quantile sketch (rank error 0.1%)."""
    return C.outdoor_weather_medians(stored_games(spark, data_dir), approx_accuracy=1000)


def clean_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all stored games, write the all-season table, and return it."""
    out = C.clean_schedules(stored_games(spark, data_dir))
    path = run_dir(spark, "clean_schedules")
    if not sink_table(out, path):
        return out
    return spark.read.parquet(path)


def clean_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the efficiency metrics of stored player-weeks, write and return the table."""
    out = C.clean_weekly_stats(stored_player_weeks(spark, data_dir))
    path = run_dir(spark, "clean_weekly_stats")
    if not sink_table(out, path):
        return out
    return spark.read.parquet(path)


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stored plays season by season in one plan."""
    return C.clean_plays(stored_plays(spark, data_dir))


def play_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL counts of every play column per season."""
    return C.column_profile(stored_plays(spark, data_dir, nan_as_null=False))


def season_range_scan(spark: SparkSession, data_dir: str, first_season: int = 2015,
                      last_season: int = 2020) -> DataFrame:
    """Stored plays of an inclusive season range, columns unchanged.

    The season predicate is applied before the stored-row window so it reaches the scan.
    """
    plays = scan_season_range(read_table(spark, data_dir, "pbp"), first_season, last_season)
    return keep_first(plays, ("game_id", "play_id"), cluster_by=("game_id",))


def unlanded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose latest delivery carries a score different from the stored first row."""
    raw = read_table(spark, data_dir, "schedules").select(
        "game_id", "season", "week", "home_score", "away_score", "total", "fetched_at")
    raw = raw.repartition("game_id")
    first = keep_first(raw, ("game_id",)).alias("s")
    last = keep_latest(raw, ("game_id",)).alias("l")
    changed = (~F.col("s.home_score").eqNullSafe(F.col("l.home_score"))
               | ~F.col("s.away_score").eqNullSafe(F.col("l.away_score"))
               | ~F.col("s.total").eqNullSafe(F.col("l.total")))
    return first.join(last, "game_id").where(changed).select(
        "game_id", F.col("s.season").alias("season"), F.col("s.week").alias("week"),
        F.col("s.home_score").alias("stored_home_score"),
        F.col("s.away_score").alias("stored_away_score"),
        F.col("l.home_score").alias("latest_home_score"),
        F.col("l.away_score").alias("latest_away_score"),
        F.col("s.fetched_at").alias("stored_fetched_at"),
        F.col("l.fetched_at").alias("latest_fetched_at"))


ALL_SEASONS_PLAYS_SQL = "WITH " + STORED_PLAYS_SQL + """,
held AS (
  SELECT season, count(touchdown) AS touchdown, count(interception) AS interception,
         count(fumble_lost) AS fumble_lost, count(complete_pass) AS complete_pass,
         count(penalty_yards) AS penalty_yards, count(n_offense) AS n_offense, count(n_defense) AS n_defense
  FROM stored_plays GROUP BY season
)
SELECT p.* EXCLUDE (yrdln, extra_point_result) REPLACE (
  CASE WHEN h.touchdown > 0 THEN coalesce(p.touchdown, 0) END AS touchdown,
  CASE WHEN h.interception > 0 THEN coalesce(p.interception, 0) END AS interception,
  CASE WHEN h.fumble_lost > 0 THEN coalesce(p.fumble_lost, 0) END AS fumble_lost,
  CASE WHEN h.complete_pass > 0 THEN coalesce(p.complete_pass, 0) END AS complete_pass,
  CASE WHEN h.penalty_yards > 0 THEN coalesce(p.penalty_yards, 0) END AS penalty_yards,
  CASE WHEN h.n_offense > 0 THEN trunc(coalesce(p.n_offense, 0)) END AS n_offense,
  CASE WHEN h.n_defense > 0 THEN trunc(coalesce(p.n_defense, 0)) END AS n_defense)
FROM stored_plays p JOIN held h ON p.season IS NOT DISTINCT FROM h.season
"""


def all_seasons_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored plays cleaned season by season and stacked into one table.

    Each season is written with only the columns that hold a value in it. The stacked table has all
    declared columns; one that a season lacks is NULL there.
    """
    root = run_dir(spark, "all_seasons_plays")
    stored_plays(spark, data_dir).write.partitionBy("season").parquet(f"{root}/stored")
    plays = spark.read.parquet(f"{root}/stored")
    found = C.season_columns(C.column_profile(plays))

    def store(season: int) -> DataFrame:
        path = f"{root}/seasons/{season}"
        C.clean_season(plays.where(F.col("season") == season), found[season]).write.parquet(path)
        return spark.read.parquet(path)

    # A single season has too few tasks for all cores, so several are written at a time.
    with ThreadPoolExecutor(SEASONS_AT_A_TIME) as pool:
        seasons = list(pool.map(store, sorted(found)))
    if not seasons:
        return spark.createDataFrame([], PBP)
    stacked = union_seasons([*seasons, spark.createDataFrame([], PBP)], PBP).select(*PBP.fieldNames())
    stacked.write.parquet(f"{root}/all")
    return spark.read.parquet(f"{root}/all")


MISSING_GAME_DATA_SQL = "WITH " + STORED_GAMES_SQL + """,
plays AS (SELECT game_id, count(DISTINCT play_id) AS n FROM pbp GROUP BY game_id),
players AS (SELECT season, week, recent_team AS team, count(DISTINCT player_id) AS n FROM weekly_stats GROUP BY ALL),
snaps AS (SELECT season, week, team, count(DISTINCT player_id) AS n FROM snap_counts GROUP BY ALL),
found AS (
  SELECT g.game_id, g.season, g.week, g.home_score IS NOT NULL AND g.away_score IS NOT NULL AS has_result,
    coalesce(p.n, 0) AS plays, coalesce(h.n, 0) AS home_players, coalesce(a.n, 0) AS away_players,
    coalesce(hs.n, 0) AS home_snap_players, coalesce(aws.n, 0) AS away_snap_players,
    EXISTS (FROM advanced_games x WHERE x.game_id = g.game_id AND x.season = g.season AND x.week = g.week) AS has_extras
  FROM stored_games g
  LEFT JOIN plays p USING (game_id)
  LEFT JOIN players h ON (h.season, h.week, h.team) = (g.season, g.week, g.home_team)
  LEFT JOIN players a ON (a.season, a.week, a.team) = (g.season, g.week, g.away_team)
  LEFT JOIN snaps hs ON (hs.season, hs.week, hs.team) = (g.season, g.week, g.home_team)
  LEFT JOIN snaps aws ON (aws.season, aws.week, aws.team) = (g.season, g.week, g.away_team)
)
SELECT * FROM found WHERE NOT has_result OR NOT has_extras OR least(
  plays, home_players, away_players, home_snap_players, away_snap_players) = 0
"""


def missing_game_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored games that lack a result, plays, player statistics, snap counts or extras."""
    found = scan_named_tables(spark, data_dir, ("pbp", "weekly_stats", "snap_counts", "advanced_games"))
    return missing_data(stored_games(spark, data_dir), found["pbp"], found["weekly_stats"],
                        found["snap_counts"], found["advanced_games"])
