"""Fantasy points forecast from what is known before a week is played.

The forecast is a linear regression per season, learned from all player-weeks of earlier seasons.
Spark adds up the products of all features per season; only these sums, whose size depends on the
number of features and seasons, reach the driver, which solves one small system per season.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.operators import players as P
from downfield.operators.logistic import matrix

POINTS = "fantasy_points_fanduel"
POSITIONS = ("QB", "RB", "WR", "TE")
# Pull of the coefficients towards 0, in player-weeks: fits on few rows stay near the mean.
STEADINESS = 20.0


def _number(value: Column | str) -> Column:
    """A double that a sum can take: missing and non-finite values are 0."""
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(F.abs(value) < 1e12, value).otherwise(0.0)


def team_prices(games: DataFrame) -> DataFrame:
    """What the market expects of each team in a week: its points, its margin, and the venue.

    A team with several games in a week gets their mean.
    """
    sides = [F.struct(F.col(team).alias("recent_team"), F.lit(home).alias("at_home"),
                      (F.col("spread_line") * sign).alias("team_margin"),
                      (F.col("total_line") / 2 + F.col("spread_line") * sign / 2).alias("team_points"))
             for team, home, sign in (("home_team", 1.0, 1), ("away_team", 0.0, -1))]
    return (games.select("season", "week", F.inline(F.array(*sides)))
            .groupBy("season", "week", "recent_team")
            .agg(*(F.avg(c).alias(c) for c in ("at_home", "team_margin", "team_points"))))


def forecast_rows(weekly: DataFrame, games: DataFrame) -> DataFrame:
    """One row per stored player-week: its points, trailing mean and features `x` known before it.

    The features are the trailing form of all statistics and of usage, earlier meetings with the
    opponent, the mean over all earlier weeks, how many of these there are, the position, and the
    game's prices. Players without history, position or game have 0 there.
    """
    rows = P.player_form(P.fantasy_points(P.ensure_stats(weekly)))
    rows = P.player_usage_form(P.player_form_vs_opponent(rows, (POINTS,)))
    known = [c for c in rows.columns if c.startswith("rolling_")]
    before = Window.partitionBy("player_id").orderBy(*P.PLAYER_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"past_weeks": F.count(F.lit(1)).over(before),
                             "past_points": F.avg(_number(POINTS)).over(before)})
    rows = rows.join(team_prices(games), ["season", "week", "recent_team"], "left")
    place = [F.coalesce(F.col("position") == p, F.lit(False)).cast("double") for p in POSITIONS]
    new = (F.col("past_weeks") == 0).cast("double")
    values = [*map(_number, (*known, "past_points", "at_home", "team_margin", "team_points")),
              F.log1p("past_weeks"), new, F.col("team_points").isNull().cast("double"),
              *place, *(p * new for p in place), *(p * _number("past_points") for p in place)]
    return rows.select("player_id", "season", "week", F.col(POINTS).alias("actual_points"),
                       F.col(f"rolling_{POINTS}_8_weeks").alias("form_points"), F.array(*values).alias("x"))


def season_products(rows: DataFrame, n_features: int) -> dict[int, np.ndarray]:
    """Per season, the sums of products of constant, features and points over all its rows."""
    upper = np.triu_indices(n_features + 2)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            season, y = batch.column("season").to_numpy(), batch.column("y").to_numpy()
            terms = np.column_stack((np.ones(len(y)), matrix(batch.column("x"), n_features), y))
            for one in np.unique(season).tolist():
                own = terms[season == one]
                sums[one] = sums.get(one, 0.0) + (own.T @ own)[upper]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
            ["season", "sums"])

    total = (rows.select("season", "x", _number("actual_points").alias("y"))
             .mapInArrow(add_up, "season int, sums array<double>")
             .groupBy("season").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")))
    found = {}
    for row in total.collect():
        full = np.zeros((n_features + 2, n_features + 2))
        full[upper] = row["sums"].toArray()
        found[row["season"]] = full + np.triu(full, 1).T
    return found


def solve_regression(products: np.ndarray) -> np.ndarray:
    """Constant and coefficients of the steadied least squares fit from the sums of products."""
    n = products[0, 0]
    mean = products[0, 1:] / n
    spread = products[1:, 1:] / n - np.outer(mean, mean)
    variance = np.diag(spread)[:-1]
    # A feature that hardly varies against its size is rounding noise.
    varies = variance > 1e-9 * (1.0 + mean[:-1] ** 2)
    deviation = np.sqrt(variance[varies])
    shared = spread[:-1, :-1][np.ix_(varies, varies)] / np.outer(deviation, deviation)
    weights = np.zeros(len(variance))
    weights[varies] = np.linalg.solve(shared + np.eye(len(deviation)) * STEADINESS / n,
                                      spread[:-1, -1][varies] / deviation) / deviation
    return np.concatenate(([mean[-1] - weights @ mean[:-1]], weights))


def forecast_points(rows: DataFrame, first_season: int, last_season: int) -> DataFrame:
    """Forecast every player-week of the given seasons from all rows of earlier seasons.

    `rows` come from `forecast_rows` and are read twice, so they should be stored. A season without
    earlier rows is left out.
    """
    first = rows.select(F.size("x").alias("n")).first()
    products = season_products(rows, first["n"]) if first else {}
    fitted = []
    for season in range(first_season, last_season + 1):
        earlier = [products[s] for s in sorted(products) if s < season]
        if earlier:
            constant, *weights = solve_regression(np.sum(earlier, axis=0)).tolist()
            fitted.append((season, constant, weights))
    # One row per season.
    models = rows.sparkSession.createDataFrame(fitted, "season int, constant double, weights array<double>")
    terms = F.zip_with("x", "weights", lambda value, weight: value * weight)
    return rows.join(F.broadcast(models), "season").select(
        "player_id", "season", "week", "actual_points", "form_points",
        F.aggregate(terms, F.col("constant"), lambda total, term: total + term).alias("predicted_points"))
