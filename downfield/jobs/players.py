"""Player-week jobs over stored weekly statistics, schedules and plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.jobs.teams import STORED_GAMES_SQL, STORED_PLAYS_SQL
from downfield.operators import forecast
from downfield.operators import players as P
from downfield.session import run_dir
from downfield.sources import stored_games, stored_player_weeks, stored_plays

STORED_WEEKS_SQL = """
stored_weeks AS (
  SELECT * FROM weekly_stats
  QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY fetched_at) = 1
),
scored AS (
  SELECT *, 0.04 * coalesce(passing_yards, 0) + 4 * coalesce(passing_tds, 0)
            - coalesce(interceptions, 0) + 0.1 * coalesce(rushing_yards, 0)
            + 6 * coalesce(rushing_tds, 0) + 0.1 * coalesce(receiving_yards, 0)
            + 6 * coalesce(receiving_tds, 0) + 0.5 * coalesce(receptions, 0)
            AS fantasy_points_fanduel
  FROM stored_weeks
)"""

FANTASY_POINTS_SQL = "WITH " + STORED_WEEKS_SQL + """
SELECT player_id, season, week, fantasy_points_fanduel FROM scored
"""

LOOKUP_SQL = STORED_WEEKS_SQL + ",\n" + STORED_GAMES_SQL + """,
by_team AS (
  SELECT season, week, game_id, CAST(gameday AS DATE) AS gameday, home_team AS team, 1 AS is_home FROM stored_games
  UNION ALL
  SELECT season, week, game_id, CAST(gameday AS DATE), away_team, 0 FROM stored_games
),
lookup AS (
  SELECT w.*, b.game_id, b.gameday, b.is_home
  FROM scored w LEFT JOIN by_team b
    ON w.season = b.season AND w.week = b.week AND w.recent_team = b.team
)"""

TEAM_FANTASY_FORM_SQL = "WITH " + STORED_WEEKS_SQL + ",\n" + STORED_GAMES_SQL + """,
weeks AS (
  SELECT season, week, home_team AS team FROM stored_games
  UNION
  SELECT season, week, away_team FROM stored_games
),
sums AS (
  SELECT season, week, recent_team AS team, sum(fantasy_points_fanduel) AS fantasy_points
  FROM scored GROUP BY ALL
)
SELECT season, week, team, fantasy_points,
  coalesce(avg(fantasy_points) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS rolling_fantasy_points_3_weeks,
  coalesce(avg(fantasy_points) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS rolling_fantasy_points_5_weeks,
  coalesce(avg(fantasy_points) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) AS rolling_fantasy_points_8_weeks
FROM weeks LEFT JOIN sums USING (season, week, team)
WINDOW w AS (PARTITION BY team ORDER BY season, week)
"""

PLAYER_GAME_LOOKUP_SQL = "WITH " + LOOKUP_SQL + """
SELECT player_id, season, week, recent_team, game_id, gameday, is_home FROM lookup
"""


def _roll(metrics, partition, order, template, null_guard=None):
    cols = []
    for m in metrics:
        for w in (3, 5, 8):
            expr = (f"coalesce(avg({m}) OVER (PARTITION BY {partition} ORDER BY {order} "
                    f"ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING), 0)")
            if null_guard:
                expr = f"CASE WHEN {null_guard} THEN 0.0 ELSE {expr} END"
            cols.append(f"{expr} AS " + template.format(metric=m, width=w))
    return ",\n       ".join(cols)


_FILLED = """
filled AS (
  SELECT * REPLACE (coalesce(passing_yards, 0) AS passing_yards,
    coalesce(passing_tds, 0) AS passing_tds, coalesce(interceptions, 0) AS interceptions,
    coalesce(rushing_yards, 0) AS rushing_yards, coalesce(rushing_tds, 0) AS rushing_tds,
    coalesce(receiving_yards, 0) AS receiving_yards, coalesce(receiving_tds, 0) AS receiving_tds,
    coalesce(receptions, 0) AS receptions, coalesce(target_share, 0) AS target_share)
  FROM scored
)"""

PLAYER_FORM_SQL = "WITH " + STORED_WEEKS_SQL + "," + _FILLED + """
SELECT player_id, season, week,
       """ + _roll(P.FORM_STATS, "player_id", "season, week", "rolling_{metric}_{width}_weeks") + """
FROM filled
"""

OPPONENT_POINTS_ALLOWED_SQL = "WITH " + STORED_WEEKS_SQL + """
SELECT player_id, season, week, opponent_team, position,
  CASE WHEN opponent_team IS NULL OR position IS NULL THEN NULL
       ELSE avg(fantasy_points_ppr) OVER (PARTITION BY season, week, opponent_team, position) END
    AS opp_avg_fantasy_allowed
FROM stored_weeks
"""

PLAYER_FORM_VS_OPPONENT_SQL = "WITH " + STORED_WEEKS_SQL + "," + _FILLED + """
SELECT player_id, season, week, opponent_team,
       """ + _roll(P.MATCHUP_STATS, "player_id, opponent_team", "season, week",
                   "rolling_{metric}_vs_opponent_{width}_weeks", "opponent_team IS NULL") + """
FROM filled
"""

PLAYER_FORM_BY_VENUE_SQL = "WITH " + LOOKUP_SQL + """,
filled AS (
  SELECT * REPLACE (coalesce(passing_yards, 0) AS passing_yards,
    coalesce(rushing_yards, 0) AS rushing_yards, coalesce(receiving_yards, 0) AS receiving_yards)
  FROM lookup
)
SELECT player_id, season, week, game_id, is_home,
       """ + _roll(P.MATCHUP_STATS, "player_id, is_home", "season, week, gameday, game_id",
                   "rolling_{metric}_home_{width}_weeks", "is_home IS NULL") + """
FROM filled
"""

PLAYER_USAGE_FORM_SQL = "WITH " + STORED_WEEKS_SQL + "," + _FILLED + """
SELECT player_id, season, week,
       """ + _roll(["target_share"], "player_id", "season, week",
                   "rolling_{metric}_{width}_weeks") + """
FROM filled
"""

TEAM_PACE_SQL = "WITH " + STORED_PLAYS_SQL + """
SELECT season, week, posteam AS team, CAST(count(*) AS BIGINT) AS pace,
       CAST(count_if(play_type = 'run') AS BIGINT) AS run_plays,
       CAST(count_if(play_type = 'pass') AS BIGINT) AS pass_plays,
       count_if(play_type = 'run') / greatest(count_if(play_type = 'pass'), 1) AS run_pass_ratio
FROM stored_plays WHERE posteam IS NOT NULL GROUP BY ALL
"""

COVERED_SQL = STORED_PLAYS_SQL + """,
covered AS (
  SELECT *, defense_coverage_type AS coverage, defense_man_zone_type AS scheme FROM stored_plays
  WHERE defense_coverage_type IS NOT NULL AND defense_man_zone_type IS NOT NULL
)"""

COVERAGE_SHARES_SQL = "WITH " + COVERED_SQL + """,
c AS (SELECT * FROM covered WHERE defteam IS NOT NULL),
pairs AS (SELECT DISTINCT coverage, scheme FROM c),
dw AS (SELECT season, week, defteam, count(*) AS total FROM c GROUP BY ALL),
n AS (SELECT season, week, defteam, coverage, scheme, count(*) AS plays FROM c GROUP BY ALL)
SELECT dw.season, dw.week, dw.defteam, p.coverage, p.scheme,
       CAST(coalesce(n.plays, 0) AS BIGINT) AS plays, coalesce(n.plays, 0) / dw.total AS share
FROM dw CROSS JOIN pairs p
LEFT JOIN n ON n.season = dw.season AND n.week = dw.week AND n.defteam = dw.defteam
           AND n.coverage = p.coverage AND n.scheme = p.scheme
"""

ROLES_SQL = COVERED_SQL + """,
receiver AS (
  SELECT receiver_player_id AS player_id, season, week, coverage, scheme,
         avg(yards_gained) AS receiver_yds_per_target, avg(complete_pass) AS receiver_catch_rate,
         CAST(count(*) AS BIGINT) AS receiver_targets
  FROM covered WHERE receiver_player_id IS NOT NULL GROUP BY ALL
),
passer AS (
  SELECT passer_player_id AS player_id, season, week, coverage, scheme,
         avg(yards_gained) AS passer_yds_per_att, avg(complete_pass) AS passer_comp_rate,
         CAST(count(*) AS BIGINT) AS passer_attempts,
         coalesce(sum(pass_touchdown), 0.0) AS passer_pass_tds,
         coalesce(sum(interception), 0.0) AS passer_interceptions
  FROM covered WHERE passer_player_id IS NOT NULL GROUP BY ALL
),
rusher AS (
  SELECT rusher_player_id AS player_id, season, week, coverage, scheme,
         avg(yards_gained) AS rusher_yds_per_carry, CAST(count(*) AS BIGINT) AS rusher_carries,
         coalesce(sum(rush_touchdown), 0.0) AS rusher_rush_tds
  FROM covered WHERE rusher_player_id IS NOT NULL GROUP BY ALL
)"""

RECEIVER_VS_COVERAGE_SQL = "WITH " + ROLES_SQL + "\nSELECT * FROM receiver\n"
PASSER_VS_COVERAGE_SQL = "WITH " + ROLES_SQL + "\nSELECT * FROM passer\n"
RUSHER_VS_COVERAGE_SQL = "WITH " + ROLES_SQL + "\nSELECT * FROM rusher\n"


def _long_sql():
    parts = []
    for role, metrics in P.ROLE_METRICS.items():
        for m in metrics:
            parts.append(f"SELECT player_id, season, week, '{role}' AS role, '{m}' AS metric, "
                         f"coverage, scheme, CAST({m} AS DOUBLE) AS value FROM {role}")
    return "\nUNION ALL\n".join(parts)


COVERAGE_HISTORY_SQL = "WITH " + ROLES_SQL + """,
long AS (""" + _long_sql() + """)
SELECT player_id, season, week, role, metric, coverage, scheme, value,
  avg(value) OVER (PARTITION BY player_id, season, role, metric, coverage, scheme ORDER BY week
                   ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS last3,
  avg(value) OVER (PARTITION BY player_id, season, role, metric, coverage, scheme ORDER BY week
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS season_to_date
FROM long
"""


def _scored_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fantasy_points(stored_player_weeks(spark, data_dir))


def fantasy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-point-per-reception fantasy points of every stored player-week."""
    return _scored_weeks(spark, data_dir).select("player_id", "season", "week",
                                                 "fantasy_points_fanduel")


def team_fantasy_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing fantasy points of every team before each week it plays."""
    return P.team_fantasy_form(_scored_weeks(spark, data_dir), stored_games(spark, data_dir))


def player_game_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game, date and venue of every stored player-week."""
    return P.player_game_lookup(stored_player_weeks(spark, data_dir),
                                stored_games(spark, data_dir)).select(
        "player_id", "season", "week", "recent_team", "game_id", "gameday", "is_home")


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing form of thirteen weekly statistics before every player-week."""
    weeks = P.ensure_stats(_scored_weeks(spark, data_dir))
    return P.player_form(weeks).select(
        "player_id", "season", "week",
        *[f"rolling_{m}_{w}_weeks" for m in P.FORM_STATS for w in (3, 5, 8)])


def opponent_points_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-week PPR points the opponent conceded to the player's position."""
    return P.opponent_points_allowed(stored_player_weeks(spark, data_dir)).select(
        "player_id", "season", "week", "opponent_team", "position", "opp_avg_fantasy_allowed")


def player_form_vs_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing form against the same opponent."""
    weeks = P.ensure_stats(stored_player_weeks(spark, data_dir),
                           ("passing_yards", "rushing_yards", "receiving_yards"))
    return P.player_form_vs_opponent(weeks).select(
        "player_id", "season", "week", "opponent_team",
        *[f"rolling_{m}_vs_opponent_{w}_weeks" for m in P.MATCHUP_STATS for w in (3, 5, 8)])


def player_form_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing form at the same venue type, home or away."""
    weeks = P.ensure_stats(stored_player_weeks(spark, data_dir),
                           ("passing_yards", "rushing_yards", "receiving_yards"))
    lookup = P.player_game_lookup(weeks, stored_games(spark, data_dir))
    return P.player_form_by_venue(lookup).select(
        "player_id", "season", "week", "game_id", "is_home",
        *[f"rolling_{m}_home_{w}_weeks" for m in P.MATCHUP_STATS for w in (3, 5, 8)])


def player_usage_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing target share before every player-week."""
    out = P.player_usage_form(stored_player_weeks(spark, data_dir))
    cols = [c for c in out.columns if c.startswith("rolling_")]
    return out.select("player_id", "season", "week", *cols)


def team_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and run-to-pass ratio of each offence per season week."""
    return P.team_pace(stored_plays(spark, data_dir))


def coverage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each defence-week's plays in every coverage and scheme."""
    return P.coverage_shares(stored_plays(spark, data_dir))


def receiver_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver results per week against each coverage."""
    return P.receiver_vs_coverage(stored_plays(spark, data_dir))


def passer_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passer results per week against each coverage."""
    return P.passer_vs_coverage(stored_plays(spark, data_dir))


def rusher_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rusher results per week against each coverage."""
    return P.rusher_vs_coverage(stored_plays(spark, data_dir))


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form last-three and season-to-date history against each coverage."""
    return P.coverage_history(P.role_metrics_long(stored_plays(spark, data_dir))).select(
        "player_id", "season", "week", "role", "metric", "coverage", "scheme", "value",
        "last3", "season_to_date")


def coverage_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage history pivoted to one row per player, season, week and role."""
    long = P.coverage_history(P.role_metrics_long(stored_plays(spark, data_dir)))
    return P.coverage_history_wide(long)


def player_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide player-week feature table built from all three stored feeds."""
    from downfield.operators.teams import team_game_features
    from downfield.plans.player_week import PLAY_COLUMNS
    from downfield.plans.player_week import player_week_features as build
    games = stored_games(spark, data_dir)
    # Four branches and two column-discovery jobs read the stored plays: write them once as a
    # Parquet table on shared storage (each branch then reads only its columns) rather than
    # resolving the stored rows again in each. Other columns are left out before the plays are shuffled.
    path = run_dir(spark, "player_week_plays")
    stored_plays(spark, data_dir).select(*PLAY_COLUMNS).write.mode("overwrite").parquet(path)
    plays = spark.read.parquet(path)
    return build(stored_player_weeks(spark, data_dir), games, plays,
                 team_game_features(games, plays))


def player_points_forecast(spark: SparkSession, data_dir: str, first_season: int = 2009,
                           last_season: int = 2024) -> DataFrame:
    """Fantasy points forecast of every player-week, beside the player's recent average and the points scored."""
    path = run_dir(spark, "player_points_forecast")
    forecast.forecast_rows(stored_player_weeks(spark, data_dir), stored_games(spark, data_dir)).write.parquet(path)
    return forecast.forecast_points(spark.read.parquet(path), first_season, last_season)
