"""Bet selection, settlement and summary as set-based operators over predictions.

The stake is flat and no bet depends on an earlier one, so every step is a projection,
filter or aggregation: nothing runs row by row on the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.functions import decimal_odds, implied_probability, parse_gameday
from downfield.operators.markets import MARKET_SIDES, TARGETS

STAKE = 10.0
VALUE_THRESHOLD = 0.02

# Minimum edges to choose from, in rising order.
EDGE_THRESHOLDS = (0.0, 0.02, 0.04, 0.06, 0.08, 0.10)

# Redraws of a market's bets: blocks that run side by side, and the redraws of each.
REDRAW_BLOCKS = 80
REDRAWS_PER_BLOCK = 500

LEDGER_COLUMNS = (
    "game_id", "season", "week", "gameday", "home_team", "away_team", "target", "bet_side",
    "model_prob", "implied_prob", "edge", "original_odds", "decimal_odds", "true_outcome",
    "predicted_outcome", "profit_loss", "outcome_str",
)


def _by_target(index: int) -> Column:
    expr = None
    for target, sides in MARKET_SIDES.items():
        value = F.lit(sides[index]) if index in (0, 2) else F.col(sides[index])
        expr = (F.when(F.col("target") == target, value) if expr is None
                else expr.when(F.col("target") == target, value))
    return expr


def pick_side(predictions: DataFrame, games: DataFrame) -> DataFrame:
    """Take the side the model favours in each (target, game) and price it.

    predictions: target, game_id, prob (of the first side), label.
    games: one row per game_id with the six American prices.
    p >= 0.5 takes the first side (home or over) with model_prob p and outcome label;
    otherwise the second side with 1 - p and 1 - label. Only the favoured side is priced.
    """
    prices = games.select("game_id", *{s[1] for s in MARKET_SIDES.values()},
                          *{s[3] for s in MARKET_SIDES.values()})
    joined = predictions.join(prices, "game_id", "left")
    first = F.col("prob") >= 0.5
    odds = F.when(first, _by_target(1)).otherwise(_by_target(3))
    return joined.select(
        "target", "game_id",
        F.when(first, _by_target(0)).otherwise(_by_target(2)).alias("bet_side"),
        F.when(first, F.col("prob")).otherwise(1 - F.col("prob")).alias("model_prob"),
        implied_probability(odds).alias("implied_prob"),
        decimal_odds(odds).alias("decimal_odds"),
        odds.alias("original_odds"),
        F.when(first, F.col("label")).otherwise(1 - F.col("label")).cast("int")
         .alias("true_outcome"))


def _priced(sides: DataFrame) -> DataFrame:
    """Sides that can be bet on and settled, with their edge over the price."""
    return (sides.where(F.col("implied_prob").isNotNull() & F.col("decimal_odds").isNotNull()
                        & F.col("true_outcome").isNotNull())
                 .withColumn("edge", F.col("model_prob") - F.col("implied_prob")))


def _profit(stake: float) -> Column:
    return F.when(F.col("true_outcome") == 1, stake * (F.col("decimal_odds") - 1.0)).otherwise(F.lit(-stake))


def value_bets(sides: DataFrame, threshold: float = VALUE_THRESHOLD) -> DataFrame:
    """Priced sides whose model probability beats the implied one by more than `threshold`."""
    return _priced(sides).where(F.col("edge") > threshold)


def bet_ledger(bets: DataFrame, games: DataFrame, stake: float = STAKE) -> DataFrame:
    """Settle each bet at a flat stake: a win pays stake * (decimal odds - 1), a loss costs
    the stake. `games` supplies season, week, gameday and teams."""
    info = games.select("game_id", "season", "week", "gameday", "home_team", "away_team")
    won = F.col("true_outcome") == 1
    return (bets.join(info, "game_id", "left")
                .withColumns({
                    "predicted_outcome": F.lit(1),
                    "profit_loss": _profit(stake),
                    "outcome_str": F.when(won, F.lit("Win")).otherwise(F.lit("Loss")),
                })
                .select(*LEDGER_COLUMNS))


def backtest_summary(spark: SparkSession, ledger: DataFrame,
                     targets: Sequence[str] = TARGETS, stake: float = STAKE) -> DataFrame:
    """Per market: profit, amount wagered, bets, win rate % and ROI %; zeros without bets."""
    per = ledger.groupBy("target").agg(
        F.sum("profit_loss").alias("total_profit"),
        F.count(F.lit(1)).alias("total_bets_placed"),
        F.count_if(F.col("outcome_str") == "Win").alias("wins"))
    markets = spark.createDataFrame([(t,) for t in targets], "target string")
    bets = F.coalesce(F.col("total_bets_placed"), F.lit(0)).cast("long")
    profit = F.coalesce(F.col("total_profit"), F.lit(0.0))
    wagered = bets * stake
    return (F.broadcast(markets).join(per, "target", "left").select(
        "target",
        profit.alias("total_profit"),
        wagered.cast("double").alias("total_wagered"),
        bets.alias("total_bets_placed"),
        F.coalesce(F.try_divide(100.0 * F.col("wins"), bets), F.lit(0.0)).alias("win_rate_on_bets"),
        F.coalesce(F.try_divide(100.0 * profit, wagered), F.lit(0.0)).alias("roi")))


def _redraw(rows: pa.Table) -> pa.Table:
    """Returns of one block of redraws, from the number of bets per profit of a market."""
    rows = rows.sort_by("profit_loss")
    target, block = rows.column("target")[0].as_py(), rows.column("block")[0].as_py()
    profits, bets = (rows.column(c).to_numpy() for c in ("profit_loss", "bets"))
    n = int(bets.sum())
    draw = np.random.default_rng([zlib.crc32(target.encode()), block])
    drawn = draw.multinomial(n, bets / n, size=REDRAWS_PER_BLOCK) @ profits
    return pa.table({"target": [target] * len(drawn), "bets": pa.array([n] * len(drawn), pa.int64()),
                     "profit": [float(bets @ profits)] * len(drawn), "redrawn": drawn})


def profit_interval(ledger: DataFrame, stake: float = STAKE) -> DataFrame:
    """How far each market's return could be luck, by drawing its bets anew many times.

    A redraw takes as many bets as the market has, any of them each time. `roi_low` and `roi_high`
    (percent) hold the middle 95% of the redraws, and `loss_chance` is the share that lose money.
    Bets are first counted by profit. As prices are whole American odds, a block holds few rows
    however many bets there are. Equal ledgers give equal results.
    """
    counted = ledger.groupBy("target", "profit_loss").agg(F.count(F.lit(1)).alias("bets"))
    redrawn = (counted.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(REDRAW_BLOCKS - 1))))
               .groupBy("target", "block")
               .applyInArrow(_redraw, "target string, bets long, profit double, redrawn double"))

    def roi(profit: str) -> Column:
        return 100.0 * F.col(profit) / (stake * F.col("bets"))

    return redrawn.select("target", "bets", roi("profit").alias("roi"), roi("redrawn").alias("redrawn")).groupBy(
        "target").agg(
        F.max("bets").alias("bets"), F.max("roi").alias("roi"),
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY redrawn)").alias("roi_low"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY redrawn)").alias("roi_high"),
        F.avg((F.col("redrawn") < -1e-9).cast("double")).alias("loss_chance"))


def tuned_thresholds(sides: DataFrame, thresholds: Sequence[float] = EDGE_THRESHOLDS,
                     fixed: float = VALUE_THRESHOLD, stake: float = STAKE) -> DataFrame:
    """Bet every season with the minimum edge that earned most in earlier seasons.

    `sides` are picked sides with their `season`; `fixed` is one of `thresholds` and serves the
    first season of a market. Of equally good thresholds the lowest is taken. Returns one row per
    market and season: `threshold`, its `past_profit`, this season's `bets` and `profit`, and
    those of the fixed threshold. Bets are summed per season before anything is compared, so the
    windows only see one row per season.
    """
    totals = []
    for i, least in enumerate(thresholds):
        taken = F.col("edge") - least > 1e-9
        totals += [F.count_if(taken).alias(f"bets_{i}"),
                   F.sum(F.when(taken, _profit(stake)).otherwise(0.0)).alias(f"profit_{i}")]
    seasons = _priced(sides).groupBy("target", "season").agg(*totals)
    before = Window.partitionBy("target").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    options = F.array(*[F.struct(
        F.lit(float(least)).alias("threshold"), F.sum(f"profit_{i}").over(before).alias("past_profit"),
        F.col(f"bets_{i}").alias("bets"), F.col(f"profit_{i}").alias("profit"))
        for i, least in enumerate(thresholds)])
    usual = F.col("options")[list(thresholds).index(fixed)]
    best = F.array_max(F.transform("options", lambda o: o["past_profit"]))
    tuned = F.filter("options", lambda o: o["past_profit"] >= best - 1e-6)[0]
    chosen = seasons.select("target", "season", options.alias("options")).select(
        "target", "season", F.when(best.isNull(), usual).otherwise(tuned).alias("own"), usual.alias("usual"))
    return chosen.select(
        "target", "season", "own.threshold", F.coalesce("own.past_profit", F.lit(0.0)).alias("past_profit"),
        "own.bets", "own.profit", F.col("usual.bets").alias("fixed_bets"),
        F.col("usual.profit").alias("fixed_profit"))


def upcoming_spread_bets(scored: DataFrame, games: DataFrame,
                         threshold: float = VALUE_THRESHOLD) -> DataFrame:
    """The spread of every game without a result, priced on the side the model favours.

    `scored` has each game's chance that the home team covers, as `prob`. `is_bet` tells whether
    the edge over the price passes `threshold`; games without odds or a line are never bets.
    """
    home_side, home_odds, away_side, away_odds = MARKET_SIDES["home_cover_spread"]
    home = F.col("prob") >= 0.5
    odds = F.when(home, F.col(home_odds)).otherwise(F.col(away_odds))
    offers = (games.where(F.col("home_score").isNull() | F.col("away_score").isNull())
              .join(scored, "game_id").select(
        "game_id", "season", "week", parse_gameday("gameday").alias("gameday"), "home_team", "away_team",
        "spread_line", F.col("prob").alias("home_cover_prob"),
        F.when(home, home_side).otherwise(away_side).alias("bet_side"),
        F.when(home, F.col("prob")).otherwise(1 - F.col("prob")).alias("model_prob"),
        odds.alias("original_odds"), implied_probability(odds).alias("implied_prob"),
        decimal_odds(odds).alias("decimal_odds")))
    edge = F.col("model_prob") - F.col("implied_prob")
    worth = (edge > threshold) & F.col("decimal_odds").isNotNull() & F.col("spread_line").isNotNull()
    return offers.withColumns({"edge": edge, "is_bet": F.coalesce(worth, F.lit(False))})


def sample_bets(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` bets of each market in time order, with their rank.

    The top-n filter on a ranked window becomes a partial limit before the exchange, so each
    market ships at most n rows per input partition.
    """
    w = Window.partitionBy("target").orderBy("season", "week", "gameday", "game_id")
    return (ledger.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= n))
