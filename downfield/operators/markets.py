"""Betting markets: prices, labels, the game-level matchup table and model features.

Three markets are modelled. Each has a label on the game and two sides with American odds:

    target             first side / odds                 second side / odds
    home_win           home_moneyline / home_moneyline   away_moneyline / away_moneyline
    total_over         over_total / total_over_odds      under_total / total_under_odds
    home_cover_spread  home_spread_cover /               away_spread_cover /
                       home_spread_odds                  away_spread_odds

`spread_line` is the home team's expected winning margin, so the home handicap is its negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.functions import decimal_odds, implied_probability
from downfield.operators.teams import EFFICIENCY_METRICS, SCORING_METRICS

TARGETS = ("home_win", "total_over", "home_cover_spread")

# target -> (first side, first odds, second side, second odds)
MARKET_SIDES = {
    "home_win": ("home_moneyline", "home_moneyline", "away_moneyline", "away_moneyline"),
    "total_over": ("over_total", "total_over_odds", "under_total", "total_under_odds"),
    "home_cover_spread": ("home_spread_cover", "home_spread_odds",
                          "away_spread_cover", "away_spread_odds"),
}

# Output name stem per American price column: implied probability and decimal odds.
PRICE_COLUMNS = {
    "home_moneyline": ("home_implied_moneyline_prob", "home_moneyline_decimal"),
    "away_moneyline": ("away_implied_moneyline_prob", "away_moneyline_decimal"),
    "total_over_odds": ("over_implied_prob", "over_decimal"),
    "total_under_odds": ("under_implied_prob", "under_decimal"),
    "home_spread_odds": ("home_implied_spread_prob", "home_spread_decimal"),
    "away_spread_odds": ("away_implied_spread_prob", "away_spread_decimal"),
}

MARKET_PRICE_OUTPUT = (
    "home_implied_moneyline_prob", "away_implied_moneyline_prob", "home_moneyline_decimal",
    "away_moneyline_decimal", "over_implied_prob", "under_implied_prob", "over_decimal",
    "under_decimal", "home_implied_spread_prob", "away_implied_spread_prob",
    "home_spread_decimal", "away_spread_decimal",
)


def market_prices(games: DataFrame) -> DataFrame:
    """Implied probability and decimal odds of whichever of the six prices exist."""
    cols = {}
    for src, (prob, dec) in PRICE_COLUMNS.items():
        if src in games.columns:
            cols[prob] = implied_probability(src)
            cols[dec] = decimal_odds(src)
    return games.withColumns(cols)


def _sign_label(x: Column) -> Column:
    return F.when(x > 0, F.lit(1)).when(x < 0, F.lit(0))


def market_labels(games: DataFrame) -> DataFrame:
    """Labels of the three markets; ties, pushes and unplayed games get NULL."""
    d = F.col("home_score") - F.col("away_score")
    return games.withColumns({
        "home_win": _sign_label(d),
        "total_over": _sign_label(F.col("total") - F.col("total_line")),
        "home_cover_spread": _sign_label(d - F.col("spread_line")),
    })


def labelled_rows(labels: DataFrame, targets: Sequence[str] = TARGETS,
                  extra: Sequence[str] = ()) -> DataFrame:
    """One row per (target, game) with a non-NULL label: target, game_id, season, week, label."""
    stacked = labels.select(
        "game_id", "season", "week", *extra,
        F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("label"))
                           for t in targets])))
    return stacked.where(F.col("label").isNotNull()).select(
        "target", "game_id", "season", "week", "label", *extra)


def fold_counts(labelled: DataFrame, first_test: int = 2009, last_test: int = 2024,
                max_test_week: int = 18) -> DataFrame:
    """Expanding-window folds: per target and test season S, rows and positives of training
    (season < S, every week) and test (season = S, week <= max_test_week) rows.

    Counts are built from per-(target, season) totals with a running sum, never by copying
    rows into folds. Folds without training or test rows are skipped.
    """
    per_season = labelled.groupBy("target", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").cast("long").alias("pos"),
        F.count_if(F.col("week") <= max_test_week).alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("week") <= max_test_week, F.col("label"))),
                   F.lit(0)).cast("long").alias("pos_test"))
    from pyspark.sql import Window
    before = Window.partitionBy("target").orderBy("season").rowsBetween(
        Window.unboundedPreceding, -1)
    folds = per_season.select(
        "target", F.col("season").alias("test_season"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("pos").over(before), F.lit(0)).cast("long").alias("train_positives"),
        F.col("n_test").alias("test_rows"), F.col("pos_test").alias("test_positives"))
    return folds.where(F.col("test_season").between(first_test, last_test)
                       & (F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def class_balance(folds: DataFrame) -> DataFrame:
    """Class weights of every fold's training rows.

    pos_weight = negatives / positives (1 without positives); balanced weights
    n / (2 * class count), NULL for an absent class.
    """
    n = F.col("train_rows")
    pos = F.col("train_positives")
    neg = (n - pos).alias("negatives")
    return folds.select(
        "target", "test_season", neg, pos.alias("positives"),
        F.when(pos > 0, (n - pos) / pos).otherwise(F.lit(1.0)).alias("pos_weight"),
        F.when(pos > 0, n / (2 * pos)).alias("balanced_weight_pos"),
        F.when(n - pos > 0, n / (2 * (n - pos))).alias("balanced_weight_neg"))


# Per-side team columns carried into the matchup table (all known before kick-off).
SIDE_COLUMNS = ("team_rest", "team_moneyline", "team_spread_line", "team_spread_odds")


def rolling_columns(metrics: Sequence[str], widths: Sequence[int] = (3, 5, 8)) -> list[str]:
    return [f"rolling_{m}_{w}_games" for m in metrics for w in widths]


def matchup_table(games: DataFrame, team_features: DataFrame,
                  fantasy_form: DataFrame | None = None) -> DataFrame:
    """One row per game: game facts, labels, prices, and home_/away_ copies of each side's
    pre-game team features.

    `games` are cleaned stored games (typed date, imputed weather). Both sides of a game are
    picked in one aggregation, so the team features are computed once. `fantasy_form` adds each
    team's trailing fantasy points by season and week.
    """
    side_cols = [c for c in team_features.columns
                 if c in SIDE_COLUMNS or c.startswith("rolling_")]
    values = F.struct(*side_cols)
    sides = team_features.groupBy("game_id").agg(
        F.any_value(F.when(F.col("is_home") == 1, values), F.lit(True)).alias("home"),
        F.any_value(F.when(F.col("is_home") == 0, values), F.lit(True)).alias("away"))
    sides = sides.select("game_id", *[F.col(f"{side}.{c}").alias(f"{side}_{c}")
                                      for side in ("home", "away") for c in side_cols])
    base = market_labels(market_prices(games)).withColumnRenamed("temp", "temperature")
    base = base.withColumn("score_differential", F.col("home_score") - F.col("away_score"))
    joined = base.join(sides, "game_id", "left")
    if fantasy_form is not None:
        form_cols = [c for c in fantasy_form.columns if c.startswith("rolling_")]
        for side in ("home", "away"):
            form = fantasy_form.select("season", "week", F.col("team").alias(f"{side}_team"),
                                       *[F.col(c).alias(f"{side}_team_{c}") for c in form_cols])
            joined = joined.join(form, ["season", "week", f"{side}_team"], "left")
        joined = joined.select(*base.columns, *[c for c in joined.columns if c not in base.columns])
    return joined


def matchup_edges(matchup: DataFrame) -> DataFrame:
    """Each side's 5-game offensive EPA minus the other side's 5-game EPA allowed."""
    return matchup.withColumns({
        "home_off_vs_away_def_epa_diff":
            F.col("home_rolling_offensive_epa_per_play_5_games")
            - F.col("away_rolling_defensive_epa_per_play_allowed_5_games"),
        "away_off_vs_home_def_epa_diff":
            F.col("away_rolling_offensive_epa_per_play_5_games")
            - F.col("home_rolling_defensive_epa_per_play_allowed_5_games"),
    })


DIFF_METRICS = ("net_yards_per_play", "penalty_differential", "offensive_explosive_play_rate",
                "defensive_explosive_play_rate_allowed", "offensive_success_rate",
                "offensive_drive_success_rate", "avg_starting_field_position")


def diff_columns(widths: Sequence[int] = (3, 5, 8)) -> list[str]:
    return [f"rolling_{m}_diff_{w}_games" for m in DIFF_METRICS for w in widths]


def home_away_diffs(matchup: DataFrame, widths: Sequence[int] = (3, 5, 8)) -> DataFrame:
    """Home minus away for seven trailing efficiency metrics, where both sides exist."""
    cols = {}
    for m in DIFF_METRICS:
        for w in widths:
            h, a = f"home_rolling_{m}_{w}_games", f"away_rolling_{m}_{w}_games"
            if h in matchup.columns and a in matchup.columns:
                cols[f"rolling_{m}_diff_{w}_games"] = F.col(h) - F.col(a)
    return matchup.withColumns(cols)


# Inputs of the pairwise terms, in order: short name and source column.
POLYNOMIAL_INPUTS = (
    ("spread_home", "home_team_spread_line"),
    ("spread_away", "away_team_spread_line"),
    ("prob_home", "home_implied_moneyline_prob"),
    ("prob_away", "away_implied_moneyline_prob"),
    ("epa_home", "home_rolling_defensive_epa_per_play_allowed_8_games"),
    ("epa_away", "away_rolling_defensive_epa_per_play_allowed_8_games"),
    ("tov_home", "home_rolling_turnover_differential_8_games"),
    ("tov_away", "away_rolling_turnover_differential_8_games"),
)


def polynomial_terms(inputs=POLYNOMIAL_INPUTS) -> list[tuple[str, str, str]]:
    """(name, a, b) for every a before-or-equal b: squares `a_sq`, products `a_x_b`."""
    terms = []
    for i, (a, _) in enumerate(inputs):
        for b, _ in inputs[i:]:
            terms.append((f"{a}_sq" if a == b else f"{a}_x_{b}", a, b))
    return terms


def polynomial_features(matchup: DataFrame, inputs=POLYNOMIAL_INPUTS) -> DataFrame:
    """Degree-2 terms (squares and pairwise products, no bias or linear terms) of the inputs
    that exist, each zero-filled first."""
    present = [(n, src) for n, src in inputs if src in matchup.columns]
    vals = {n: F.coalesce(F.col(src).cast("double"), F.lit(0.0)) for n, src in present}
    return matchup.withColumns({name: vals[a] * vals[b]
                                for name, a, b in polynomial_terms(tuple(present))})


def _pair(cols):
    out = []
    for c in cols:
        out += [f"home_{c}", f"away_{c}"]
    return out


# Feature groups in model order. Only the first group is required.
REQUIRED_FEATURES = tuple(
    f"{side}_rolling_{m}_{w}_games" for w in (3, 5, 8) for m in SCORING_METRICS
    for side in ("home", "away")) + ("home_team_rest", "away_team_rest")
EFFICIENCY_FEATURES = tuple(f"{side}_rolling_{m}_{w}_games" for m in EFFICIENCY_METRICS
                            for w in (3, 5, 8) for side in ("home", "away"))
FANTASY_FEATURES = tuple(f"{side}_team_rolling_fantasy_points_{w}_weeks" for w in (3, 5, 8)
                         for side in ("home", "away"))
WEATHER_FEATURES = ("temperature", "wind", "precipitation")
EDGE_FEATURES = ("home_off_vs_away_def_epa_diff", "away_off_vs_home_def_epa_diff")
ODDS_FEATURES = ("home_team_moneyline", "away_team_moneyline", "home_team_spread_line",
                 "away_team_spread_line", "home_team_spread_odds", "away_team_spread_odds",
                 "home_implied_moneyline_prob", "away_implied_moneyline_prob",
                 "home_implied_spread_prob", "away_implied_spread_prob")


def model_feature_names(columns: Sequence[str]) -> list[str]:
    """Required features plus every optional feature whose column exists, in model order."""
    have = set(columns)
    missing = [c for c in REQUIRED_FEATURES if c not in have]
    if missing:
        raise ValueError(f"matchup table lacks required features {missing}")
    names = list(REQUIRED_FEATURES)
    for group in (EFFICIENCY_FEATURES, FANTASY_FEATURES, WEATHER_FEATURES, EDGE_FEATURES,
                  ODDS_FEATURES, tuple(diff_columns()),
                  tuple(n for n, _, _ in polynomial_terms())):
        names += [c for c in group if c in have and c not in names]
    return names


def game_extras(extras: DataFrame) -> DataFrame:
    """One extras row per game: a game delivered with several rows gets their means
    (the most common field condition for text)."""
    return extras.groupBy("game_id", "season", "week").agg(
        F.avg("precipitation").alias("precipitation"),
        F.avg("humidity").alias("humidity"),
        F.mode("field_condition").alias("field_condition"))


def model_frame(matchup: DataFrame, extras: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Add edges, differences and polynomial terms, attach extras, zero-fill the features.

    Returns the frame (prices and labels untouched, so missing prices stay missing) and the
    ordered feature names.
    """
    df = matchup
    if extras is not None:
        df = df.join(game_extras(extras), ["game_id", "season", "week"], "left")
    if {"home_rolling_offensive_epa_per_play_5_games",
            "away_rolling_defensive_epa_per_play_allowed_5_games"} <= set(df.columns):
        df = matchup_edges(df)
    df = polynomial_features(home_away_diffs(df))
    names = model_feature_names(df.columns)
    feats = {f"f__{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names}
    return df.withColumns(feats), names
