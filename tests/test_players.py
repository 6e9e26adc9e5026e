"""Player-week jobs against their SQL statements, plus hand-worked cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from downfield.jobs import players as J
from downfield.operators import players as P
from tests.compare import assert_same, shuffled_columns
from tests.conftest import duck_for

PW = ["player_id", "season", "week"]
COV = ["player_id", "season", "week", "coverage", "scheme"]
CASES = [
    ("fantasy_points", J.fantasy_points, J.FANTASY_POINTS_SQL, PW),
    ("team_fantasy_form", J.team_fantasy_form, J.TEAM_FANTASY_FORM_SQL, ["season", "week", "team"]),
    ("player_game_lookup", J.player_game_lookup, J.PLAYER_GAME_LOOKUP_SQL, PW + ["game_id"]),
    ("player_form", J.player_form, J.PLAYER_FORM_SQL, PW),
    ("opponent_points_allowed", J.opponent_points_allowed, J.OPPONENT_POINTS_ALLOWED_SQL, PW),
    ("player_form_vs_opponent", J.player_form_vs_opponent, J.PLAYER_FORM_VS_OPPONENT_SQL, PW),
    ("player_form_by_venue", J.player_form_by_venue, J.PLAYER_FORM_BY_VENUE_SQL,
     PW + ["game_id"]),
    ("player_usage_form", J.player_usage_form, J.PLAYER_USAGE_FORM_SQL, PW),
    ("team_pace", J.team_pace, J.TEAM_PACE_SQL, ["season", "week", "team"]),
    ("coverage_shares", J.coverage_shares, J.COVERAGE_SHARES_SQL,
     ["season", "week", "defteam", "coverage", "scheme"]),
    ("receiver_vs_coverage", J.receiver_vs_coverage, J.RECEIVER_VS_COVERAGE_SQL, COV),
    ("passer_vs_coverage", J.passer_vs_coverage, J.PASSER_VS_COVERAGE_SQL, COV),
    ("rusher_vs_coverage", J.rusher_vs_coverage, J.RUSHER_VS_COVERAGE_SQL, COV),
    ("coverage_history", J.coverage_history, J.COVERAGE_HISTORY_SQL,
     ["player_id", "season", "week", "role", "metric", "coverage", "scheme"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same(job(spark, sf_dir), duck.sql(sql), key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, key):
    assert_same(job(spark, odd_dir), duck_for(odd_dir).sql(sql), key)


def test_fantasy_example(spark):
    df = spark.createDataFrame(
        [(300.0, 2.0, 1.0, 20.0, None, 1.0)],
        "passing_yards double, passing_tds double, interceptions double, "
        "rushing_yards double, receptions double, fumbles_lost double")
    assert P.fantasy_points(df).collect()[0].fantasy_points_fanduel == pytest.approx(20.0)


def test_pace_without_passes(spark):
    plays = spark.createDataFrame([Row(season=2020, week=1, posteam="T", play_type="run")] * 5)
    assert P.team_pace(plays).collect()[0].run_pass_ratio == 5.0


def test_coverage_history_example(spark):
    rows = [Row(player_id="p", season=2020, week=w, role="receiver", metric="m",
                coverage="C", scheme="S", value=v)
            for w, v in zip(range(1, 6), [4.0, 8.0, 6.0, 10.0, 2.0])]
    out = P.coverage_history(spark.createDataFrame(rows)).orderBy("week").collect()
    assert [r.last3 for r in out] == [None, 4, 6, 6, 8]
    assert [r.season_to_date for r in out] == [None, 4, 6, 6, 7]


def test_coverage_shares_sum_to_one(spark, sf_dir):
    from pyspark.sql import functions as F
    shares = J.coverage_shares(spark, sf_dir)
    sums = shares.groupBy("season", "week", "defteam").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_coverage_wide_has_no_empty_rows(spark, sf_dir):
    wide = J.coverage_history_wide(spark, sf_dir)
    assert wide.count() > 0
    assert all(c == c.lower() for c in wide.columns)


def test_form_by_venue_shuffles_player_weeks_once(spark):
    # Made-up weeks of one player, by turns at home and away.
    weeks = spark.range(6).selectExpr(
        "string(id div 6) AS player_id", "2020 AS season", "cast(id AS int) AS week", "cast(id % 2 AS int) AS is_home", "date'2020-09-01' AS gameday",
        "string(id) AS game_id", "double(id) AS points", "string(-id) AS other")
    form = P.player_form_by_venue(weeks, ["points"], [3])
    assert [r[0] for r in form.orderBy("week").select("rolling_points_home_3_weeks").collect()] == [0, 0, 0, 1, 1, 2]
    assert sum("other" in columns for columns in shuffled_columns(form)) == 1
