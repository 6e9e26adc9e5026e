"""Market, label, fold and matchup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.jobs.teams import STORED_GAMES_SQL, _efficiency_sql, _rolling_sql
from downfield.operators import markets as M
from downfield.operators.cleaning import clean_schedules
from downfield.operators.players import fantasy_points, team_fantasy_form
from downfield.operators.teams import EFFICIENCY_METRICS, SCORING_METRICS, team_game_features
from downfield.sources import read_table, stored_games, stored_player_weeks, stored_plays

MARKET_PRICES_SQL = "WITH " + STORED_GAMES_SQL + """,
p AS (
  SELECT game_id,
    home_moneyline AS hm, away_moneyline AS am, total_over_odds AS ov,
    total_under_odds AS un, home_spread_odds AS hs, away_spread_odds AS aws
  FROM stored_games
)
SELECT game_id,
  CASE WHEN hm > 0 THEN 100.0 / (hm + 100) WHEN hm IS NOT NULL THEN abs(hm) / (abs(hm) + 100) END AS home_implied_moneyline_prob,
  CASE WHEN am > 0 THEN 100.0 / (am + 100) WHEN am IS NOT NULL THEN abs(am) / (abs(am) + 100) END AS away_implied_moneyline_prob,
  CASE WHEN hm > 0 THEN hm / 100 + 1 WHEN hm < 0 THEN 100 / abs(hm) + 1 END AS home_moneyline_decimal,
  CASE WHEN am > 0 THEN am / 100 + 1 WHEN am < 0 THEN 100 / abs(am) + 1 END AS away_moneyline_decimal,
  CASE WHEN ov > 0 THEN 100.0 / (ov + 100) WHEN ov IS NOT NULL THEN abs(ov) / (abs(ov) + 100) END AS over_implied_prob,
  CASE WHEN un > 0 THEN 100.0 / (un + 100) WHEN un IS NOT NULL THEN abs(un) / (abs(un) + 100) END AS under_implied_prob,
  CASE WHEN ov > 0 THEN ov / 100 + 1 WHEN ov < 0 THEN 100 / abs(ov) + 1 END AS over_decimal,
  CASE WHEN un > 0 THEN un / 100 + 1 WHEN un < 0 THEN 100 / abs(un) + 1 END AS under_decimal,
  CASE WHEN hs > 0 THEN 100.0 / (hs + 100) WHEN hs IS NOT NULL THEN abs(hs) / (abs(hs) + 100) END AS home_implied_spread_prob,
  CASE WHEN aws > 0 THEN 100.0 / (aws + 100) WHEN aws IS NOT NULL THEN abs(aws) / (abs(aws) + 100) END AS away_implied_spread_prob,
  CASE WHEN hs > 0 THEN hs / 100 + 1 WHEN hs < 0 THEN 100 / abs(hs) + 1 END AS home_spread_decimal,
  CASE WHEN aws > 0 THEN aws / 100 + 1 WHEN aws < 0 THEN 100 / abs(aws) + 1 END AS away_spread_decimal
FROM p
"""

LABELS_SQL = STORED_GAMES_SQL + """,
labels AS (
  SELECT game_id, season, week,
    CASE WHEN home_score - away_score > 0 THEN 1 WHEN home_score - away_score < 0 THEN 0 END AS home_win,
    CASE WHEN total > total_line THEN 1 WHEN total < total_line THEN 0 END AS total_over,
    CASE WHEN home_score - away_score - spread_line > 0 THEN 1
         WHEN home_score - away_score - spread_line < 0 THEN 0 END AS home_cover_spread
  FROM stored_games
),
labelled AS (
  SELECT 'home_win' AS target, game_id, season, week, home_win AS label FROM labels WHERE home_win IS NOT NULL
  UNION ALL
  SELECT 'total_over', game_id, season, week, total_over FROM labels WHERE total_over IS NOT NULL
  UNION ALL
  SELECT 'home_cover_spread', game_id, season, week, home_cover_spread FROM labels WHERE home_cover_spread IS NOT NULL
)"""

MARKET_LABELS_SQL = "WITH " + LABELS_SQL + "\nSELECT * FROM labels\n"

LABELLED_ROWS_SQL = "WITH " + LABELS_SQL + "\nSELECT * FROM labelled\n"

FOLDS_SQL = LABELS_SQL + """,
tests AS (SELECT DISTINCT target, season AS test_season FROM labelled
          WHERE season BETWEEN 2009 AND 2024),
folds AS (
  SELECT t.target, t.test_season,
    CAST((SELECT count(*) FROM labelled l WHERE l.target = t.target AND l.season < t.test_season) AS BIGINT) AS train_rows,
    CAST((SELECT coalesce(sum(label), 0) FROM labelled l WHERE l.target = t.target AND l.season < t.test_season) AS BIGINT) AS train_positives,
    CAST((SELECT count(*) FROM labelled l WHERE l.target = t.target AND l.season = t.test_season AND l.week <= 18) AS BIGINT) AS test_rows,
    CAST((SELECT coalesce(sum(label), 0) FROM labelled l WHERE l.target = t.target AND l.season = t.test_season AND l.week <= 18) AS BIGINT) AS test_positives
  FROM tests t
)"""

WALK_FORWARD_FOLDS_SQL = "WITH " + FOLDS_SQL + """
SELECT * FROM folds WHERE train_rows > 0 AND test_rows > 0
"""

CLASS_BALANCE_SQL = "WITH " + FOLDS_SQL + """
SELECT target, test_season, train_rows - train_positives AS negatives,
       train_positives AS positives,
       CASE WHEN train_positives > 0 THEN (train_rows - train_positives) / train_positives ELSE 1.0 END AS pos_weight,
       CASE WHEN train_positives > 0 THEN train_rows / (2 * train_positives) END AS balanced_weight_pos,
       CASE WHEN train_rows - train_positives > 0 THEN train_rows / (2 * (train_rows - train_positives)) END AS balanced_weight_neg
FROM folds WHERE train_rows > 0 AND test_rows > 0
"""

GAME_EXTRAS_JOIN_SQL = "WITH " + STORED_GAMES_SQL + """
SELECT g.game_id, g.season, g.week, a.precipitation, a.humidity, a.field_condition
FROM stored_games g
LEFT JOIN advanced_games a ON a.game_id = g.game_id AND a.season = g.season AND a.week = g.week
"""


def _form_sql() -> str:
    metrics = list(SCORING_METRICS) + list(EFFICIENCY_METRICS)
    return _efficiency_sql() + """,
form AS (
  SELECT *, """ + _rolling_sql(metrics) + """
  FROM eff
),
home AS (SELECT * FROM form WHERE is_home = 1),
away AS (SELECT * FROM form WHERE is_home = 0)"""


MATCHUP_EDGES_SQL = "WITH " + _form_sql() + """
SELECT g.game_id,
  h.rolling_offensive_epa_per_play_5_games - a.rolling_defensive_epa_per_play_allowed_5_games
    AS home_off_vs_away_def_epa_diff,
  a.rolling_offensive_epa_per_play_5_games - h.rolling_defensive_epa_per_play_allowed_5_games
    AS away_off_vs_home_def_epa_diff
FROM stored_games g LEFT JOIN home h USING (game_id) LEFT JOIN away a USING (game_id)
"""

HOME_AWAY_DIFFS_SQL = "WITH " + _form_sql() + """
SELECT g.game_id, """ + ",\n  ".join(
    f"h.rolling_{m}_{w}_games - a.rolling_{m}_{w}_games AS rolling_{m}_diff_{w}_games"
    for m in M.DIFF_METRICS for w in (3, 5, 8)) + """
FROM stored_games g LEFT JOIN home h USING (game_id) LEFT JOIN away a USING (game_id)
"""


def _poly_sql() -> str:
    src = {
        "spread_home": "h.team_spread_line", "spread_away": "a.team_spread_line",
        "prob_home": "CASE WHEN g.home_moneyline > 0 THEN 100.0 / (g.home_moneyline + 100) "
                     "WHEN g.home_moneyline IS NOT NULL THEN abs(g.home_moneyline) / "
                     "(abs(g.home_moneyline) + 100) END",
        "prob_away": "CASE WHEN g.away_moneyline > 0 THEN 100.0 / (g.away_moneyline + 100) "
                     "WHEN g.away_moneyline IS NOT NULL THEN abs(g.away_moneyline) / "
                     "(abs(g.away_moneyline) + 100) END",
        "epa_home": "h.rolling_defensive_epa_per_play_allowed_8_games",
        "epa_away": "a.rolling_defensive_epa_per_play_allowed_8_games",
        "tov_home": "h.rolling_turnover_differential_8_games",
        "tov_away": "a.rolling_turnover_differential_8_games",
    }
    inner = ", ".join(f"coalesce(CAST({e} AS DOUBLE), 0.0) AS {n}" for n, e in src.items())
    terms = ", ".join(f"{a} * {b} AS {name}" for name, a, b in M.polynomial_terms())
    return ("WITH " + _form_sql() + f""",
inputs AS (
  SELECT g.game_id, {inner}
  FROM stored_games g LEFT JOIN home h USING (game_id) LEFT JOIN away a USING (game_id)
)
SELECT game_id, {terms} FROM inputs
""")


POLYNOMIAL_FEATURES_SQL = _poly_sql()


def stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.market_labels(stored_games(spark, data_dir))


def market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied probabilities and decimal odds of each stored game's six prices."""
    return M.market_prices(stored_games(spark, data_dir)).select(
        "game_id", *M.MARKET_PRICE_OUTPUT)


def market_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the three markets for each stored game."""
    return stored_labels(spark, data_dir).select("game_id", "season", "week", *M.TARGETS)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per market and game."""
    return M.labelled_rows(stored_labels(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives of every expanding-window fold."""
    return M.fold_counts(M.labelled_rows(stored_labels(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights of every fold's training rows."""
    return M.class_balance(walk_forward_folds(spark, data_dir))


def game_extras_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored games with their optional extras rows attached."""
    games = stored_games(spark, data_dir).select("game_id", "season", "week")
    extras = read_table(spark, data_dir, "advanced_games")
    return games.join(extras, ["game_id", "season", "week"], "left").select(
        "game_id", "season", "week", "precipitation", "humidity", "field_condition")


def build_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matchup table from cleaned stored games and the team-game features."""
    games = stored_games(spark, data_dir)
    features = team_game_features(games, stored_plays(spark, data_dir))
    weekly = fantasy_points(stored_player_weeks(spark, data_dir))
    return M.matchup_table(clean_schedules(games), features, team_fantasy_form(weekly, games))


def matchup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored game with both sides' pre-game form, prices and labels."""
    return build_matchup(spark, data_dir)


def matchup_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence-versus-defence EPA edges of every game."""
    return M.matchup_edges(build_matchup(spark, data_dir)).select(
        "game_id", "home_off_vs_away_def_epa_diff", "away_off_vs_home_def_epa_diff")


def home_away_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-minus-away trailing efficiency differences of every game."""
    return M.home_away_diffs(build_matchup(spark, data_dir)).select(
        "game_id", *M.diff_columns())


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares and pairwise products of eight market and form inputs per game."""
    return M.polynomial_features(build_matchup(spark, data_dir)).select(
        "game_id", *[n for n, _, _ in M.polynomial_terms()])


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required and available optional model features of each game, zero-filled."""
    extras = read_table(spark, data_dir, "advanced_games", missing_ok=True)
    frame, names = M.model_frame(build_matchup(spark, data_dir), extras)
    return frame.select("game_id", "season", "week",
                        *[F.col(f"f__{n}").alias(n) for n in names])
