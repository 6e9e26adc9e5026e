"""Team-game jobs over stored schedules and plays.

The SQL constants beside the jobs state the same results in DuckDB SQL over views named
after the landed tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import ratings
from downfield.operators import teams as T
from downfield.sources import stored_games, stored_plays

STORED_GAMES_SQL = """
stored_games AS (
  SELECT * FROM schedules
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) = 1
)"""

STORED_PLAYS_SQL = """
stored_plays AS (
  SELECT * REPLACE (CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa) FROM pbp
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY fetched_at) = 1
)"""

TEAM_ROWS_SQL = STORED_GAMES_SQL + """,
outcomes AS (
  SELECT *, home_score - away_score AS d,
         CASE WHEN home_score - away_score > 0 THEN 1 ELSE 0 END AS hw,
         CASE WHEN total > total_line THEN 1.0 WHEN total < total_line THEN 0.0 ELSE 0.5 END AS tov
  FROM stored_games
),
team_rows AS (
  SELECT game_id, season, week, CAST(gameday AS DATE) AS gameday, home_team AS team,
         away_team AS opponent, 1 AS is_home, home_score AS team_score,
         away_score AS opponent_score, d AS team_score_differential, hw AS team_win,
         home_rest AS team_rest, total, total_line, tov AS total_over,
         home_moneyline AS team_moneyline, spread_line AS team_spread_line,
         home_spread_odds AS team_spread_odds, CAST(NULL AS DOUBLE) AS opponent_spread_line
  FROM outcomes
  UNION ALL
  SELECT game_id, season, week, CAST(gameday AS DATE), away_team, home_team, 0, away_score,
         home_score, -d, 1 - hw, away_rest, total, total_line, tov, away_moneyline,
         -spread_line, away_spread_odds, spread_line
  FROM outcomes
)"""

GAME_OUTCOMES_SQL = "WITH " + STORED_GAMES_SQL + """
SELECT game_id, season, week, home_score - away_score AS score_differential,
       abs(home_score - away_score) AS abs_score_differential,
       CASE WHEN home_score - away_score > 0 THEN 1 ELSE 0 END AS home_win,
       CASE WHEN total > total_line THEN 1.0 WHEN total < total_line THEN 0.0 ELSE 0.5 END
         AS total_over
FROM stored_games
"""

TEAM_PERSPECTIVE_SQL = "WITH " + TEAM_ROWS_SQL + "\nSELECT * FROM team_rows\n"


def _rolling_sql(metrics, partition="team", order="gameday, game_id", suffix="games"):
    cols = []
    for m in metrics:
        for w in (3, 5, 8):
            cols.append(
                f"coalesce(avg({m}) OVER (PARTITION BY {partition} ORDER BY {order} "
                f"ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING), 0) AS rolling_{m}_{w}_{suffix}")
    return ",\n       ".join(cols)


TEAM_SCORING_FORM_SQL = "WITH " + TEAM_ROWS_SQL + """
SELECT game_id, team,
       """ + _rolling_sql(T.SCORING_METRICS) + """
FROM team_rows
"""

FLAGS_SQL = STORED_PLAYS_SQL + """,
flagged AS (
  SELECT *,
    coalesce(play_type IN ('pass', 'run') AND yardline_100 <= 20, false) AS is_redzone_attempt,
    coalesce(play_type IN ('pass', 'run') AND yardline_100 <= 20 AND touchdown = 1, false)
      AS is_redzone_td,
    coalesce(down = 3, false) AS is_third_down_attempt,
    coalesce(down = 3 AND first_down = 1, false) AS is_third_down_conversion,
    coalesce((play_type = 'run' AND coalesce(yards_gained, 0) >= 10)
          OR (play_type = 'pass' AND coalesce(yards_gained, 0) >= 20), false) AS is_explosive_play,
    coalesce(interception = 1 OR fumble_lost = 1, false) AS turnover_committed,
    CASE WHEN coalesce((down = 1 AND coalesce(yards_gained, 0) >= 0.4 * ydstogo)
           OR (down = 2 AND coalesce(yards_gained, 0) >= 0.6 * ydstogo)
           OR (down IN (3, 4) AND first_down = 1), false) THEN 1 ELSE 0 END AS is_success,
    CAST(trunc(coalesce(yards_gained, 0)) AS BIGINT) AS yards_trunc
  FROM stored_plays
)"""

PLAY_FLAGS_SQL = "WITH " + FLAGS_SQL + """
SELECT game_id, play_id, posteam, defteam, is_redzone_attempt, is_redzone_td,
       is_third_down_attempt, is_third_down_conversion, is_explosive_play,
       turnover_committed, is_success
FROM flagged
"""

OFFENSE_SQL = FLAGS_SQL + """,
offense AS (
  SELECT game_id, posteam AS team,
         CAST(count_if(is_redzone_attempt) AS BIGINT) AS redzone_attempts,
         CAST(count_if(is_redzone_td) AS BIGINT) AS redzone_tds,
         CAST(count_if(is_third_down_attempt) AS BIGINT) AS third_down_attempts,
         CAST(count_if(is_third_down_conversion) AS BIGINT) AS third_down_conversions,
         CAST(count_if(turnover_committed) AS BIGINT) AS turnovers_committed,
         avg(epa) AS offensive_epa_per_play,
         CAST(sum(yards_trunc) AS BIGINT) AS total_offensive_yards,
         CAST(count(*) AS BIGINT) AS total_offensive_plays,
         CAST(count_if(is_explosive_play) AS BIGINT) AS offensive_explosive_plays,
         CAST(count_if(is_success = 1) AS BIGINT) AS offensive_successes,
         coalesce(sum(penalty_yards), 0.0) AS penalty_yards_committed
  FROM flagged WHERE posteam IS NOT NULL GROUP BY game_id, posteam
)"""

OFFENSE_BY_GAME_SQL = "WITH " + OFFENSE_SQL + "\nSELECT * FROM offense\n"

DEFENSE_SQL = FLAGS_SQL + """,
defense AS (
  SELECT game_id, defteam AS team,
         CAST(count_if(turnover_committed) AS BIGINT) AS turnovers_forced,
         avg(epa) AS defensive_epa_per_play_allowed,
         CAST(sum(yards_trunc) AS BIGINT) AS total_defensive_yards_allowed,
         CAST(count(*) AS BIGINT) AS total_defensive_plays_faced,
         CAST(count_if(is_explosive_play) AS BIGINT) AS explosive_plays_allowed,
         coalesce(sum(penalty_yards), 0.0) AS penalty_yards_forced
  FROM flagged WHERE defteam IS NOT NULL GROUP BY game_id, defteam
)"""

DEFENSE_BY_GAME_SQL = "WITH " + DEFENSE_SQL + "\nSELECT * FROM defense\n"

DRIVES_SQL = STORED_PLAYS_SQL + """,
drive_rows AS (
  SELECT game_id, posteam AS team, drive_id,
         max(CASE WHEN coalesce(touchdown = 1 OR field_goal_result = 'made', false)
             THEN 1 ELSE 0 END) AS scored,
         arg_min(yardline_100, play_id) FILTER (WHERE yardline_100 IS NOT NULL) AS start_yl
  FROM stored_plays WHERE drive_id IS NOT NULL AND posteam IS NOT NULL
  GROUP BY ALL
),
drives AS (
  SELECT game_id, team, CAST(count(*) AS BIGINT) AS drives,
         CAST(sum(scored) AS BIGINT) AS scoring_drives,
         sum(scored) / count(*) AS offensive_drive_success_rate,
         avg(start_yl) AS avg_starting_field_position
  FROM drive_rows GROUP BY ALL
)"""

DRIVE_SUCCESS_RATE_SQL = "WITH " + DRIVES_SQL + """
SELECT game_id, team, drives, scoring_drives, offensive_drive_success_rate FROM drives
"""

DRIVE_START_POSITION_SQL = "WITH " + DRIVES_SQL + """
SELECT game_id, team, avg_starting_field_position FROM drives
"""

def _efficiency_sql() -> str:
    body = TEAM_ROWS_SQL + "," + FLAGS_SQL
    offense = OFFENSE_SQL[len(FLAGS_SQL):]
    defense = DEFENSE_SQL[len(FLAGS_SQL):]
    drives = DRIVES_SQL[len(STORED_PLAYS_SQL):]
    return body + offense + defense + drives + """,
eff AS (
  SELECT r.*,
    coalesce(o.redzone_tds / nullif(o.redzone_attempts, 0), 0.0) AS redzone_td_pct,
    coalesce(o.third_down_conversions / nullif(o.third_down_attempts, 0), 0.0) AS third_down_conv_pct,
    CAST(coalesce(d.turnovers_forced, 0) - coalesce(o.turnovers_committed, 0) AS DOUBLE)
      AS turnover_differential,
    coalesce(o.offensive_epa_per_play, 0.0) AS offensive_epa_per_play,
    coalesce(d.defensive_epa_per_play_allowed, 0.0) AS defensive_epa_per_play_allowed,
    coalesce((coalesce(o.total_offensive_yards, 0) - coalesce(d.total_defensive_yards_allowed, 0))
      / nullif(coalesce(o.total_offensive_plays, 0) + coalesce(d.total_defensive_plays_faced, 0), 0),
      0.0) AS net_yards_per_play,
    coalesce(d.penalty_yards_forced, 0.0) - coalesce(o.penalty_yards_committed, 0.0)
      AS penalty_differential,
    coalesce(o.offensive_explosive_plays / nullif(o.total_offensive_plays, 0), 0.0)
      AS offensive_explosive_play_rate,
    coalesce(d.explosive_plays_allowed / nullif(d.total_defensive_plays_faced, 0), 0.0)
      AS defensive_explosive_play_rate_allowed,
    coalesce(o.offensive_successes / nullif(o.total_offensive_plays, 0), 0.0)
      AS offensive_success_rate,
    coalesce(v.offensive_drive_success_rate, 0.0) AS offensive_drive_success_rate,
    coalesce(v.avg_starting_field_position, 0.0) AS avg_starting_field_position
  FROM team_rows r
  LEFT JOIN offense o USING (game_id, team)
  LEFT JOIN defense d USING (game_id, team)
  LEFT JOIN drives v USING (game_id, team)
)"""


TEAM_GAME_EFFICIENCY_SQL = "WITH " + _efficiency_sql() + """
SELECT game_id, team, """ + ", ".join(T.EFFICIENCY_METRICS) + """
FROM eff
"""

TEAM_EFFICIENCY_FORM_SQL = "WITH " + _efficiency_sql() + """
SELECT game_id, team,
       """ + _rolling_sql(T.EFFICIENCY_METRICS) + """
FROM eff
"""


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score differential, home win flag and totals outcome of every stored game."""
    return T.game_outcomes(stored_games(spark, data_dir)).select(
        "game_id", "season", "week", "score_differential", "abs_score_differential",
        "home_win", "total_over")


def team_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two team rows per stored game, each from that side's point of view."""
    return T.team_perspective(stored_games(spark, data_dir))


def team_scoring_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's trailing points for, against and margin before every game."""
    rows = T.team_perspective(stored_games(spark, data_dir))
    out = T.team_scoring_form(rows)
    return out.select("game_id", "team", *[f"rolling_{m}_{w}_games"
                                           for m in T.SCORING_METRICS for w in (3, 5, 8)])


def play_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red-zone, third-down, explosive, turnover and success flags of every stored play."""
    return T.play_flags(stored_plays(spark, data_dir)).select(
        "game_id", "play_id", "posteam", "defteam", "is_redzone_attempt", "is_redzone_td",
        "is_third_down_attempt", "is_third_down_conversion", "is_explosive_play",
        "turnover_committed", "is_success")


def offense_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive play totals per game and team."""
    return T.offense_by_game(stored_plays(spark, data_dir))


def defense_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defensive play totals per game and team."""
    return T.defense_by_game(stored_plays(spark, data_dir))


def drive_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scoring drives per game and team."""
    return T.drive_success_rate(stored_plays(spark, data_dir))


def drive_start_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average drive starting position per game and team."""
    return T.drive_start_position(stored_plays(spark, data_dir))


def _efficiency_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = T.team_perspective(stored_games(spark, data_dir))
    return T.team_game_efficiency(rows, stored_plays(spark, data_dir)), rows


def team_game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve per-game efficiency metrics of every team row."""
    return _efficiency_rows(spark, data_dir)[0].select("game_id", "team",
                                                       *T.EFFICIENCY_METRICS)


def team_efficiency_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means of the efficiency metrics before every team-game."""
    eff, rows = _efficiency_rows(spark, data_dir)
    out = T.team_efficiency_form(eff)
    return out.select("game_id", "team", *[f"rolling_{m}_{w}_games"
                                           for m in T.EFFICIENCY_METRICS for w in (3, 5, 8)])


def team_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full team-game feature table."""
    return T.team_game_features(stored_games(spark, data_dir), stored_plays(spark, data_dir))


def strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent-adjusted strength of both teams before every stored game."""
    return ratings.strength_ratings(stored_games(spark, data_dir))
