"""Team ratings, points forecasts and the luck in a profit, against plain computations."""

from __future__ import annotations

import itertools
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from downfield.jobs import players, teams
from downfield.operators.bets import profit_interval
from downfield.operators.forecast import solve_regression
from downfield.operators.ratings import fit_ratings, strength_ratings
from downfield.sources import stored_games

GAME = "game_id string, season int, week int, home_team string, away_team string, home_score int, away_score int"


def test_ratings_of_two_teams(spark):
    # Made-up games: A beats B by 10 at home and ties there.
    games = spark.createDataFrame([
        ("g1", 2020, 1, "A", "B", 20, 10), ("g2", 2020, 2, "B", "A", 7, 7), ("g3", 2020, 3, "A", "B", None, None),
        ("g4", 2021, 1, "C", "B", 3, 0), ("g5", 2022, 1, "A", "B", 3, 0), ("g6", 2024, 1, "A", "B", 3, 0)], GAME)
    found = {r["game_id"]: r for r in strength_ratings(games).collect()}
    assert len(found) == 6
    assert tuple(found["g1"])[5:] == tuple(found["g6"])[5:] == (0, 0.0, 0.0, 0.0, 0.0)
    assert tuple(found["g3"])[5:] == pytest.approx((2, 5.0, 2.0, -2.0, 9.0))
    assert tuple(found["g4"])[5:] == pytest.approx((2, 5.0, 0.0, -2.0, 7.0))
    # The only game used is explained by the home edge alone.
    assert tuple(found["g5"])[5:] == pytest.approx((1, 3.0, 0.0, 0.0, 3.0))


def test_ratings_minimise_the_errors_of_all_used_games(spark, odd_dir):
    games = stored_games(spark, odd_dir).toPandas()
    found = teams.strength_ratings(spark, odd_dir).toPandas().set_index("game_id")
    assert len(found) == len(games)
    names = sorted({*games.home_team, *games.away_team})
    for game in games.itertuples():
        used = games[games.home_score.notna() & games.away_score.notna()
                     & ((games.season == game.season - 1) | (games.season == game.season) & (games.week < game.week))]
        row = found.loc[game.game_id]
        assert row.used_games == len(used)
        if used.empty:
            continue
        terms = np.array([[1.0, *((t == g.home_team) - (t == g.away_team) * 1.0 for t in names)]
                          for g in used.itertuples()])
        pull = np.hstack((np.zeros((len(names), 1)), np.eye(len(names))))
        d = (used.home_score - used.away_score).to_numpy(float)
        edge, *ratings = np.linalg.lstsq(np.vstack((terms, pull)), np.concatenate((d, np.zeros(len(names)))))[0]
        of = dict(zip(names, ratings, strict=True))
        wanted = (edge, of[game.home_team], of[game.away_team], edge + of[game.home_team] - of[game.away_team])
        assert (row.home_edge, row.home_rating, row.away_rating, row.expected_margin) == pytest.approx(wanted, abs=1e-7)


def test_ratings_of_many_teams_take_little_memory():
    # Made-up results: 1,000 teams in a ring, each at home to its next five.
    home = np.tile(np.arange(1000), 5)
    away = (home + np.repeat(np.arange(1, 6), 1000)) % 1000
    tracemalloc.start()
    edge, ratings = fit_ratings([f"t{i:03}" for i in home], [f"t{i:03}" for i in away], np.ones(5000),
                                (home * 7 % 31 - away * 7 % 31 + 3).astype(float))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
    found = np.array([ratings[f"t{i:03}"] for i in range(1000)])
    missed = (home * 7 % 31 - away * 7 % 31 + 3) - edge - found[home] + found[away]
    # At the minimum no change of the edge or of a rating lowers the sum of squares.
    assert missed.sum() == pytest.approx(0, abs=1e-6)
    assert np.bincount(home, missed) - np.bincount(away, missed) == pytest.approx(found, abs=1e-6)


def test_profit_interval_against_all_redraws(spark):
    # Made-up ledgers: two small ones whose redraws can all be listed, and a single bet.
    ledgers = {"few": [9.0, -10.0, -10.0, 21.5, 5.0], "even": [10.0, -10.0, 10.0, -10.0, 10.0, -10.0], "one": [4.0]}
    rows = spark.createDataFrame([(t, p) for t, bets in ledgers.items() for p in bets], "target string, profit_loss double")
    found = {r["target"]: r for r in profit_interval(rows).collect()}
    assert found == {r["target"]: r for r in profit_interval(rows.repartition(5)).collect()}
    for target, bets in ledgers.items():
        every = np.sort([10.0 * sum(drawn) / len(bets) for drawn in itertools.product(bets, repeat=len(bets))])
        low, low_end, high, high_end = (every[min(int(q * len(every)), len(every) - 1)] for q in (0.02, 0.03, 0.97, 0.98))
        row = found[target]
        assert row["bets"] == len(bets) and row["roi"] == pytest.approx(10.0 * sum(bets) / len(bets))
        assert low - 1e-9 <= row["roi_low"] <= low_end + 1e-9 and high - 1e-9 <= row["roi_high"] <= high_end + 1e-9
        assert row["loss_chance"] == pytest.approx((every < -1e-9).mean(), abs=0.015)
    assert found["one"]["roi_low"] == found["one"]["roi_high"] == found["one"]["roi"]


def test_profit_interval_without_bets(spark):
    assert profit_interval(spark.createDataFrame([], "target string, profit_loss double")).count() == 0


def test_regression_finds_a_line_and_ignores_constant_features():
    draw = np.random.default_rng(3)
    x = np.column_stack((draw.normal(5, 2, 200_000), np.full(200_000, 7.0), draw.normal(size=200_000)))
    terms = np.column_stack((np.ones(len(x)), x, 3 + 2 * x[:, 0] - x[:, 2]))
    assert solve_regression(terms.T @ terms) == pytest.approx([3, 2, 0, -1], abs=2e-3)
    assert solve_regression(terms[:1].T @ terms[:1]) == pytest.approx([terms[0, -1], 0, 0, 0])


def test_forecast_beats_the_recent_average(spark, sf_dir):
    rows = players.player_points_forecast(spark, sf_dir).toPandas()
    form = players.player_form(spark, sf_dir).where(F.col("season").between(2009, 2024)).toPandas()
    keys = ["player_id", "season", "week"]
    assert len(rows) == len(form) > 1000 and not rows.duplicated(keys).any()
    assert np.isfinite(rows.predicted_points).all()
    both = rows.merge(form, on=keys)
    assert np.allclose(both.form_points, both.rolling_fantasy_points_fanduel_8_weeks)
    errors = [((rows[c] - rows.actual_points) ** 2).mean() ** 0.5 for c in ("predicted_points", "form_points")]
    assert errors[0] < 0.97 * errors[1], errors


def test_forecast_knows_nothing_of_its_week_or_later_ones(spark, sf_dir, tmp_path):
    # The landed statistics with made-up figures from week 10 of 2015 on.
    weekly = spark.read.parquet(f"{sf_dir}/weekly_stats.parquet")
    later = (F.col("season") > 2015) | (F.col("season") == 2015) & (F.col("week") >= 10)
    for c in ("passing_yards", "rushing_yards", "receiving_yards", "receptions", "target_share", "fantasy_points_ppr"):
        weekly = weekly.withColumn(c, F.when(later, F.lit(77.0)).otherwise(F.col(c)))
    weekly.write.parquet(str(tmp_path / "weekly_stats.parquet"))
    spark.read.parquet(f"{sf_dir}/schedules.parquet").write.parquet(str(tmp_path / "schedules.parquet"))
    known = (F.col("season") < 2015) | (F.col("season") == 2015) & (F.col("week") <= 10)
    before, after = ({(r["player_id"], r["season"], r["week"]): r["predicted_points"] for r in
                      players.player_points_forecast(spark, d).where(known).collect()} for d in (sf_dir, str(tmp_path)))
    assert before.keys() == after.keys() and any(k[1:] == (2015, 10) for k in before)
    assert all(before[k] == pytest.approx(after[k], abs=1e-6) for k in before)
