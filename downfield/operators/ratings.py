"""Team strength from results, adjusted for the opponents met."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ratings are settled once no correction, in points, is larger than this.
SETTLED = 1e-12
STEPS = 10_000


def fit_ratings(home: list[str], away: list[str], games: np.ndarray,
                margins: np.ndarray) -> tuple[float, dict[str, float]]:
    """Home edge and a rating per team that explain the margins best.

    Each pair of teams comes with its number of games and the sum of their margins, home minus away.
    The solution minimises the squared errors of all games plus the squares of the ratings, so a
    team with few games stays near 0. It is found by conjugate gradients, which hold a few numbers
    per pair and per team, and no table of pairs by teams.
    """
    teams, place = np.unique([*home, *away], return_inverse=True)
    at_home, at_away = place[:len(home)], place[len(home):]

    def per_team(values: np.ndarray) -> np.ndarray:
        """Sum of `values` over all pairs, and per team its home minus its away sum."""
        return np.concatenate(([values.sum()], np.bincount(at_home, values, len(teams))
                               - np.bincount(at_away, values, len(teams))))

    def curved(move: np.ndarray) -> np.ndarray:
        change = per_team(games * (move[0] + move[1:][at_home] - move[1:][at_away]))
        change[1:] += move[1:]
        return change

    scale = np.concatenate(([games.sum()], 1.0 + np.bincount(place, np.tile(games, 2), len(teams))))
    found, rest = np.zeros(len(scale)), per_team(margins)
    step = rest / scale
    move, size = step, rest @ step
    for _ in range(STEPS):
        if np.abs(step).max() <= SETTLED:
            break
        slope = curved(move)
        length = size / (move @ slope)
        found, rest = found + length * move, rest - length * slope
        step = rest / scale
        size, before = rest @ step, size
        move = step + size / before * move
    return float(found[0]), dict(zip(teams.tolist(), found[1:].tolist(), strict=True))


def _fit_week(rows: pa.Table) -> pa.Table:
    games = rows.column("games").to_numpy()
    edge, ratings = fit_ratings(rows.column("home_team").to_pylist(), rows.column("away_team").to_pylist(),
                                games, rows.column("margins").to_numpy().astype(float))
    return pa.table({
        "season": rows.column("season")[:1], "week": rows.column("week")[:1],
        "used_games": pa.array([int(games.sum())], pa.int64()), "home_edge": [edge],
        "ratings": pa.array([list(ratings.items())], pa.map_(pa.string(), pa.float64()))})


def strength_ratings(games: DataFrame) -> DataFrame:
    """Both teams' strength and the expected home margin before every game, played or not.

    A week is rated on the games with a result of earlier weeks of its season and of the season
    before. Teams without such games get 0, and a week without any gets 0 throughout. Results are
    summed per pair of teams before a week is fitted, so what one task holds depends on the number
    of teams and not of games.
    """
    results = (games.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
               .withColumn("margin", F.col("home_score") - F.col("away_score"))
               .where(F.col("margin").isNotNull())
               .groupBy("season", "week", "home_team", "away_team")
               .agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margins")))
    history = results.select(
        F.explode(F.array("season", F.col("season") + 1)).alias("season"),
        F.col("season").alias("played_season"), F.col("week").alias("played_week"),
        "home_team", "away_team", "games", "margins")
    weeks = games.select("season", "week").distinct()
    used = (history.join(weeks, "season")
            .where((F.col("played_season") < F.col("season")) | (F.col("played_week") < F.col("week")))
            .groupBy("season", "week", "home_team", "away_team")
            .agg(F.sum("games").alias("games"), F.sum("margins").alias("margins")))
    rated = used.groupBy("season", "week").applyInArrow(
        _fit_week, "season int, week int, used_games long, home_edge double, ratings map<string,double>")

    def rating(team: str):
        return F.coalesce(F.try_element_at("ratings", F.col(team)), F.lit(0.0))

    # One row per week of the calendar.
    return games.join(F.broadcast(rated), ["season", "week"], "left").select(
        "game_id", "season", "week", "home_team", "away_team",
        F.coalesce("used_games", F.lit(0)).cast("long").alias("used_games"),
        F.coalesce("home_edge", F.lit(0.0)).alias("home_edge"),
        rating("home_team").alias("home_rating"), rating("away_team").alias("away_rating"),
    ).withColumn("expected_margin", F.col("home_edge") + F.col("home_rating") - F.col("away_rating"))
