"""Model jobs: walk-forward fits per market and season, the final model and its scoring."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.functions import parse_gameday
from downfield.jobs.markets import build_matchup, stored_labels
from downfield.operators import bets as B
from downfield.operators import markets as M
from downfield.operators import models as ML
from downfield.session import run_dir, shared_dir
from downfield.sources import stored_games
from downfield.sources.ingest import path_exists

# Market of the model that is kept for later games.
FINAL_TARGET = "home_cover_spread"


def _games(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Stored games with labels and zero-filled model features, and the names of the latter.

    The optional extras are left out: they are known only after the game.
    """
    frame, names = M.model_frame(build_matchup(spark, data_dir))
    feats = [f"f__{n}" for n in names]
    return frame.select("game_id", "season", "week", *M.TARGETS, *feats), feats


def _labelled(games: DataFrame, feats: list[str], targets=M.TARGETS) -> DataFrame:
    """One row per market and labelled game with its features, cached for reuse across folds.

    Features stay beside the labels when these are stacked, so they are built once.
    """
    rows = M.labelled_rows(games.where(F.col("game_id").isNotNull()), targets, extra=feats)
    return rows.withColumn("label", F.col("label").cast("double")).cache()


def _frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    games, feats = _games(spark, data_dir)
    return _labelled(games, feats), feats


def _folds(rows: DataFrame) -> DataFrame:
    return M.fold_counts(rows.select("target", "game_id", "season", "week",
                                     F.col("label").cast("int").alias("label")))


def fold_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fold's rows standardised by that fold's training mean and population deviation."""
    rows, feats = _frame(spark, data_dir)
    return ML.fold_standardize(rows, feats, _folds(rows))


def _walk(spark, data_dir, members):
    rows, feats = _frame(spark, data_dir)
    path = run_dir(spark, "walk_forward")
    ML.walk_forward(rows, feats, _folds(rows), members=members).write.parquet(path)
    rows.unpersist()
    return spark.read.parquet(path)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward logistic regression probabilities per market and test game."""
    return _walk(spark, data_dir, ("logistic",))


def fit_boosted_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward weighted boosted-tree probabilities per market and test game."""
    return _walk(spark, data_dir, ("weighted",))


def fit_boosted_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward leaf-limited boosted-tree probabilities per market and test game."""
    return _walk(spark, data_dir, ("unweighted",))


def walk_forward_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward ensemble probabilities per market and test game."""
    return _walk(spark, data_dir, ML.MEMBERS)


def model_path(spark: SparkSession, data_dir: str, target: str = FINAL_TARGET) -> str:
    """Where the final model for `target` trained on `data_dir` is kept."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/downfield/ensembles/{target}/{digest}"


def _final_fold(rows: DataFrame, target: str) -> DataFrame:
    fold = ML.final_fold(rows, target)
    found = fold.collect()
    if not found:
        raise ValueError(f"no labelled rows for {target}; cannot fit the final model")
    return rows.sparkSession.createDataFrame(found, fold.schema)


def _save(spark: SparkSession, data_dir: str, model: bytes, feats: list[str], target: str) -> None:
    # The names say which columns the model's numbers belong to, and in which order.
    saved = spark.createDataFrame([(bytearray(model), feats)], "model binary, features array<string>")
    saved.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(
        model_path(spark, data_dir, target))


def _fit_and_save(spark: SparkSession, data_dir: str, games: DataFrame, feats: list[str], target: str) -> dict[str, int]:
    rows = _labelled(games, feats, (target,))
    fold = _final_fold(rows, target)
    _save(spark, data_dir, ML.final_model(ML.fit_folds(rows, feats, fold), target), feats, target)
    rows.unpersist()
    counts = fold.first()
    return {"n": counts["train_rows"], "p": counts["train_positives"]}


def fit_and_save_final(spark: SparkSession, data_dir: str, target: str = FINAL_TARGET):
    """Fit the final model of one market and store it; returns its row counts and features."""
    games, feats = _games(spark, data_dir)
    return _fit_and_save(spark, data_dir, games, feats, target), feats


def fit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaler and ensemble on every game with a home-cover label and save them."""
    counts, feats = fit_and_save_final(spark, data_dir)
    return spark.createDataFrame(
        [(int(counts["n"]), int(counts["p"] or 0), len(feats))],
        "train_rows bigint, positives bigint, n_features bigint")


def load_model(spark: SparkSession, path: str) -> tuple[bytes, list[str]]:
    """The newest of the models saved at `path` and its features; earlier ones stay there."""
    saved = spark.read.parquet(path).orderBy(F.desc("saved_at")).first()
    return bytes(saved["model"]), saved["features"]


def score_games(spark: SparkSession, data_dir: str, model: bytes, features: list[str]) -> DataFrame:
    """Score every stored game (played or not) with a fitted home-cover model."""
    return ML.score(_games(spark, data_dir)[0], features, model)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved home-cover model (fitting and saving it first if none exists)."""
    path = model_path(spark, data_dir)
    games, feats = _games(spark, data_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        # The fit and the scores read the same features, which are built from all plays only once.
        built = run_dir(spark, "model_games")
        games.write.parquet(built)
        games = spark.read.parquet(built)
        _fit_and_save(spark, data_dir, games, feats, FINAL_TARGET)
    model, features = load_model(spark, path)
    return ML.score(games, features, model)


def upcoming_spread_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the spread of every game without a result with the saved home-cover model."""
    return B.upcoming_spread_bets(score_saved_model(spark, data_dir), stored_games(spark, data_dir))


def prediction_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and Brier score of the walk-forward ensemble against the past rate alone."""
    labels = M.labelled_rows(stored_labels(spark, data_dir))
    return ML.scorecard(walk_forward_predict(spark, data_dir), labels, M.fold_counts(labels))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward ensemble, value bets, settled ledger, per-market summary and the saved final model.

    The final model is fitted beside the folds. Returns the summary; the ledger is written beside it.
    """
    rows, feats = _frame(spark, data_dir)
    games = stored_games(spark, data_dir).withColumn("gameday", parse_gameday("gameday"))
    root = run_dir(spark, "backtest")
    final = _final_fold(rows, FINAL_TARGET)
    models = ML.fit_folds(rows, feats, _folds(rows).select(*final.columns).unionByName(final))
    _save(spark, data_dir, ML.final_model(models, FINAL_TARGET), feats, FINAL_TARGET)
    del models[FINAL_TARGET, ML.AFTER_ALL]
    ML.score_folds(rows, feats, models).write.parquet(f"{root}/predictions")
    preds = spark.read.parquet(f"{root}/predictions").join(
        rows.select("target", "game_id", F.col("label").cast("int").alias("label")),
        ["target", "game_id"])
    ledger = B.bet_ledger(B.value_bets(B.pick_side(preds, games)), games)
    ledger.write.parquet(f"{root}/ledger")
    summary = B.backtest_summary(spark, spark.read.parquet(f"{root}/ledger"))
    summary.write.parquet(f"{root}/summary")
    rows.unpersist()
    return spark.read.parquet(f"{root}/summary")
