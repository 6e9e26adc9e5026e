"""Team-game jobs against their SQL statements, plus hand-worked cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from downfield.jobs import teams as J
from downfield.operators import teams as T
from downfield.operators.windows import trailing_means
from tests.compare import assert_same

CASES = [
    ("game_outcomes", J.game_outcomes, J.GAME_OUTCOMES_SQL, ["game_id"]),
    ("team_perspective", J.team_perspective, J.TEAM_PERSPECTIVE_SQL, ["game_id", "team"]),
    ("team_scoring_form", J.team_scoring_form, J.TEAM_SCORING_FORM_SQL, ["game_id", "team"]),
    ("play_flags", J.play_flags, J.PLAY_FLAGS_SQL, ["game_id", "play_id"]),
    ("offense_by_game", J.offense_by_game, J.OFFENSE_BY_GAME_SQL, ["game_id", "team"]),
    ("defense_by_game", J.defense_by_game, J.DEFENSE_BY_GAME_SQL, ["game_id", "team"]),
    ("drive_success_rate", J.drive_success_rate, J.DRIVE_SUCCESS_RATE_SQL, ["game_id", "team"]),
    ("drive_start_position", J.drive_start_position, J.DRIVE_START_POSITION_SQL,
     ["game_id", "team"]),
    ("team_game_efficiency", J.team_game_efficiency, J.TEAM_GAME_EFFICIENCY_SQL,
     ["game_id", "team"]),
    ("team_efficiency_form", J.team_efficiency_form, J.TEAM_EFFICIENCY_FORM_SQL,
     ["game_id", "team"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same(job(spark, sf_dir), duck.sql(sql), key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, key):
    from tests.conftest import duck_for
    assert_same(job(spark, odd_dir), duck_for(odd_dir).sql(sql), key)


def test_trailing_mean_examples(spark):
    rows = [Row(team="A", day=i, game=f"g{i}", v=v)
            for i, v in enumerate([10.0, 20.0, 30.0, 40.0, 50.0])]
    rows += [Row(team="B", day=i, game=f"g{i}", v=v)
             for i, v in enumerate([2.0, None, 4.0, 8.0, 1.0])]
    df = spark.createDataFrame(rows, "team string, day int, game string, v double")
    for dates in ((), ("day",)):
        out = trailing_means(df, ["team"], ["day", "game"], ["v"], widths=(3,), split_on=dates)
        got = {(r.team, r.day): r.rolling_v_3_games for r in out.collect()}
        assert [got[("A", i)] for i in range(5)] == [0, 10, 15, 20, 30]
        assert [got[("B", i)] for i in range(5)] == [0, 2, 2, 3, 6]


def test_chunks_of_a_hot_team_give_the_same_means(spark):
    rng = random.Random(4)
    rows = [(None if i % 9 == 0 else "HOT", None if i % 50 == 0 else i // 7, f"g{i:04}",
             None if i % 11 == 0 else rng.random()) for i in range(700)]
    df = spark.createDataFrame(rows, "team string, day int, game string, v double")
    order = (["team"], ["day", "game"], ["v"])
    whole = {r["game"]: r for r in trailing_means(df, *order).collect()}
    cut = {r["game"]: r for r in trailing_means(df, *order, split_on=("day",), chunk_rows=20).collect()}
    assert whole.keys() == cut.keys() and len(cut) == len(rows)
    assert all(cut[g].asDict() == pytest.approx(r.asDict()) for g, r in whole.items())


def test_team_rows_of_a_tie(spark):
    games = spark.createDataFrame(
        [Row(game_id="g", season=2020, week=1, gameday="2020-09-13", home_team="H",
             away_team="A", home_score=20, away_score=20, total=40, total_line=40.0,
             home_rest=7, away_rest=6, home_moneyline=-110.0, away_moneyline=100.0,
             spread_line=1.5, home_spread_odds=-110.0, away_spread_odds=-110.0)])
    rows = {r.team: r for r in T.team_perspective(games).collect()}
    assert rows["H"].team_win == 0 and rows["A"].team_win == 1
    assert rows["H"].total_over == 0.5
    assert rows["A"].team_spread_line == -1.5 and rows["A"].opponent_spread_line == 1.5
    assert rows["H"].opponent_spread_line is None


def test_success_and_drive_start_examples(spark):
    plays = spark.createDataFrame(
        [Row(game_id="g", play_id=i, posteam="H", defteam="A", drive_id=d, down=dn,
             ydstogo=10.0, yards_gained=y, yardline_100=yl, play_type="run", touchdown=0.0,
             first_down=0.0, interception=0.0, fumble_lost=0.0, epa=0.1, penalty_yards=None,
             field_goal_result=None)
         for i, (d, dn, y, yl) in enumerate([(1, 1.0, 4.0, None), (1, 1.0, 3.0, 75.0),
                                             (1, 2.0, 6.0, 60.0), (2, 2.0, 5.0, 35.0)])],
        "game_id string, play_id bigint, posteam string, defteam string, drive_id bigint, "
        "down double, ydstogo double, yards_gained double, yardline_100 double, "
        "play_type string, touchdown double, first_down double, interception double, "
        "fumble_lost double, epa double, penalty_yards double, field_goal_result string")
    flags = [r.is_success for r in T.play_flags(plays).orderBy("play_id").collect()]
    assert flags == [1, 0, 1, 0]
    start = T.drive_start_position(plays).collect()[0]
    assert start.avg_starting_field_position == 55.0


def test_matchup_takes_both_sides_from_one_team_window(spark, sf_dir):
    from downfield.jobs.markets import matchup_table
    features = matchup_table(spark, sf_dir)
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Window [avg(" in line and "_chunk" in line for line in plan.splitlines()) == 1
    game = features.where("home_score IS NOT NULL").orderBy("season", "week", "game_id").first()
    side = {r["is_home"]: r for r in J.team_game_features(spark, sf_dir).where(
        F.col("game_id") == game["game_id"]).collect()}
    for name in ("rolling_team_score_3_games", "rolling_offensive_success_rate_8_games", "team_rest"):
        assert game[f"home_{name}"] == side[1][name] and game[f"away_{name}"] == side[0][name]
