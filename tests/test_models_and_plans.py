"""Model persistence and failure behaviour, standardisation, and plan shape checks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from downfield.jobs import models as J
from downfield.jobs import markets, players, teams
from downfield.operators import boosting
from downfield.operators.bets import upcoming_spread_bets
from downfield.operators.windows import trailing_means
from tests.conftest import data_root


def _tiny():
    return os.path.join(data_root(), "sf0.001")


def test_saved_model_reloads_and_scores_identically(spark):
    d = _tiny()
    counts, feats = J.fit_and_save_final(spark, d)
    assert counts["n"] > 0 and len(feats) >= 20
    model, names = J.load_model(spark, J.model_path(spark, d))
    assert names == feats
    before = {r.game_id: r.prob for r in J.score_games(spark, d, model, names).collect()}
    after = {r.game_id: r.prob for r in J.score_saved_model(spark, d).collect()}
    assert before.keys() == after.keys() and before
    assert all(abs(before[k] - after[k]) <= 1e-9 for k in before)
    assert all(0.0 <= p <= 1.0 for p in after.values())


def _stumps(x, y, members):
    """Trees that are a single leaf, where a test is not about their fit."""
    return {member: np.array([[[-1.0, 0.0, 0.0, 0.0, 0.1]]]) for member in members}


def test_final_model_fails_without_labels(spark, tmp_path):
    # Made-up landed tables for this test: every game unplayed, so nothing has a label.
    d = _tiny()
    for name in ("schedules", "weekly_stats", "pbp", "advanced_games"):
        df = spark.read.parquet(f"{d}/{name}.parquet")
        if name == "schedules":
            df = df.withColumn("home_score", F.lit(None).cast("int")) \
                   .withColumn("away_score", F.lit(None).cast("int"))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError):
        J.fit_final_model(spark, str(tmp_path))


def test_trees_learn_a_rule_that_no_line_separates():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(400, 6))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    for settings in (boosting.WEIGHTED, boosting.UNWEIGHTED):
        nodes = boosting.fit_trees(x[:300], y[:300], np.ones(300), settings)
        assert len(nodes) == settings.trees
        assert ((boosting.tree_chances(nodes, x[300:]) > 0.5) == y[300:]).mean() > 0.8


def least_loss(x, y, steps=60):
    """Coefficients of the balanced regression by plain Newton steps on one array."""
    x = np.hstack((x, np.ones((len(x), 1))))
    weights = np.where(y == 1, len(y) / 2 / max(y.sum(), 1), len(y) / 2 / max((1 - y).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = w + x.T @ (weights * (p - y))
        w = w - np.linalg.solve(np.eye(len(w)) + (x.T * (weights * p * (1 - p))) @ x, slope)
    assert np.abs(w + x.T @ (weights * (1 / (1 + np.exp(-x @ w)) - y))).max() < 1e-6
    return w


def test_logistic_probabilities_are_those_of_the_least_loss(spark):
    d = _tiny()
    found = {(r["target"], r["game_id"]): r["prob"] for r in J.fit_logistic(spark, d).collect()}
    table = markets.matchup_table(spark, d)
    side = ("_team_rest", "_team_moneyline", "_team_spread_line", "_team_spread_odds")
    own = ["game_id", "season", "week", *(c for c in table.columns if "rolling_" in c or c.endswith(side)),
           "temperature", "wind"]
    frame = table.select(own).toPandas().set_index("game_id")
    for part in (markets.matchup_edges, markets.home_away_diffs, markets.polynomial_features):
        frame = frame.join(part(spark, d).toPandas().set_index("game_id"))
    prices = markets.market_prices(spark, d).toPandas().set_index("game_id")
    frame = frame.join(prices[[c for c in prices if c.startswith(("home_implied", "away_implied"))]])
    features = [c for c in frame if c not in ("season", "week")]
    labels = markets.labelled_rows(spark, d).toPandas()
    folds = markets.walk_forward_folds(spark, d).toPandas()
    n = 0
    for fold in folds.itertuples():
        rows = labels[labels.target == fold.target].set_index("game_id")
        train = rows[rows.season < fold.test_season]
        test = rows[(rows.season == fold.test_season) & (rows.week <= 18)]
        x = frame.loc[train.index, features].astype(float).fillna(0.0).to_numpy()
        scale = np.where(x.std(axis=0) > 1e-12, x.std(axis=0), np.inf)
        w = least_loss((x - x.mean(axis=0)) / scale, train.label.to_numpy(float))
        z = (frame.loc[test.index, features].astype(float).fillna(0.0).to_numpy() - x.mean(axis=0)) / scale
        for game, margin in zip(test.index, z @ w[:-1] + w[-1], strict=True):
            assert found[fold.target, game] == pytest.approx(1 / (1 + np.exp(-margin)), rel=1e-4)
            n += 1
    assert n == len(found) > 20


def test_members_are_voted_by_weight():
    x = np.zeros((1, 1))
    margins = {"weighted": 0.6, "unweighted": 0.8}
    model = {k: np.array([[[-1, 0, 0, 0, np.log(p / (1 - p))]]]) for k, p in margins.items()}
    model |= {"logistic": np.array([0.0, np.log(0.4 / 0.6)])}
    assert boosting.vote(model, x)[0] == pytest.approx(0.68)


def test_walk_forward_ensemble_beats_the_base_rate(spark, sf_dir):
    card = J.prediction_scorecard(spark, sf_dir).collect()
    assert all(0 <= r["mean_prob"] <= 1 for r in card)
    total = {r["target"]: r for r in card if r["test_season"] == 0}
    assert total["home_win"]["model_log_loss"] < total["home_win"]["base_log_loss"]
    for target, row in total.items():
        assert row["test_rows"] == sum(r["test_rows"] for r in card if r["target"] == target) / 2


def test_upcoming_games_are_priced_on_the_favoured_side(spark):
    # Made-up games: a bet, one without odds, one without a line, and one already played.
    games = spark.createDataFrame(
        [("a", None, 3.0, -110.0, 100.0), ("b", None, 3.0, None, 100.0), ("c", None, None, -110.0, 100.0),
         ("d", 7, 3.0, -110.0, 100.0)],
        "game_id string, home_score int, spread_line double, home_spread_odds double, away_spread_odds double")
    games = games.selectExpr("*", "home_score AS away_score", "2024 AS season", "1 AS week",
                             "'2024-09-08' AS gameday", "'H' AS home_team", "'A' AS away_team")
    scored = spark.createDataFrame([("a", 0.3), ("b", 0.9), ("c", 0.9), ("d", 0.9)], "game_id string, prob double")
    got = {r["game_id"]: r for r in upcoming_spread_bets(scored, games).collect()}
    assert {g: (r["bet_side"], r["is_bet"]) for g, r in got.items()} == {
        "a": ("away_spread_cover", True), "b": ("home_spread_cover", False), "c": ("home_spread_cover", False)}
    assert got["a"]["edge"] == pytest.approx(0.2) and got["b"]["edge"] is None


def test_fold_standardize_uses_training_rows_only(spark, sf_dir):
    df = J.fold_standardize(spark, sf_dir)
    train = df.where("split = 'train'")
    col = [c for c in df.columns if c.startswith("f__")][0]
    stats = train.groupBy("target", "test_season").agg(F.avg(col).alias("m"))
    assert stats.where(F.abs("m") > 1e-9).count() == 0
    assert df.where("split = 'train' AND season >= test_season").count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_feature_plans(spark, sf_dir):
    for job in (teams.team_game_features, players.player_form, players.coverage_history):
        plan = _plan(job(spark, sf_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trailing_means_share_one_exchange(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("t"),
                                 F.rand(1).alias("a"), F.rand(2).alias("b"))
    out = trailing_means(df, ["k"], ["t"], ["a", "b"], (3, 5, 8))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 1
