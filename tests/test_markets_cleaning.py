"""Market, fold, matchup and cleaning jobs against their SQL statements."""

from __future__ import annotations

import itertools
import threading

import pytest

from downfield.jobs import cleaning as C
from downfield.jobs import markets as M
from downfield.schemas import PBP
from downfield.sources import scan_named_tables
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("market_prices", M.market_prices, M.MARKET_PRICES_SQL, ["game_id"]),
    ("market_labels", M.market_labels, M.MARKET_LABELS_SQL, ["game_id"]),
    ("labelled_rows", M.labelled_rows, M.LABELLED_ROWS_SQL, ["target", "game_id"]),
    ("walk_forward_folds", M.walk_forward_folds, M.WALK_FORWARD_FOLDS_SQL,
     ["target", "test_season"]),
    ("class_balance", M.class_balance, M.CLASS_BALANCE_SQL, ["target", "test_season"]),
    ("game_extras_join", M.game_extras_join, M.GAME_EXTRAS_JOIN_SQL,
     ["game_id", "precipitation", "humidity", "field_condition"]),
    ("matchup_edges", M.matchup_edges, M.MATCHUP_EDGES_SQL, ["game_id"]),
    ("home_away_diffs", M.home_away_diffs, M.HOME_AWAY_DIFFS_SQL, ["game_id"]),
    ("polynomial_features", M.polynomial_features, M.POLYNOMIAL_FEATURES_SQL, ["game_id"]),
    ("outdoor_weather_medians", C.outdoor_weather_medians, C.OUTDOOR_WEATHER_MEDIANS_SQL,
     ["season"]),
    ("clean_schedules", C.clean_schedules, C.CLEAN_SCHEDULES_SQL, ["game_id"]),
    ("clean_weekly_stats", C.clean_weekly_stats, C.CLEAN_WEEKLY_STATS_SQL,
     ["player_id", "season", "week"]),
    ("play_column_profile", C.play_column_profile, C.PLAY_COLUMN_PROFILE_SQL,
     ["season", "column_name"]),
    ("season_range_scan", C.season_range_scan, C.SEASON_RANGE_SCAN_SQL, ["game_id", "play_id"]),
    ("missing_game_data", C.missing_game_data, C.MISSING_GAME_DATA_SQL, ["game_id"]),
    ("unlanded_corrections", C.unlanded_corrections, C.UNLANDED_CORRECTIONS_SQL, ["game_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, key):
    assert_same(job(spark, sf_dir), duck.sql(sql), key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, key):
    assert_same(job(spark, odd_dir), duck_for(odd_dir).sql(sql), key)


def test_all_seasons_plays_match_sql(spark, sf_dir, duck):
    columns = [f.name for f in PBP.fields if f.name not in ("yrdln", "extra_point_result")]
    found = C.all_seasons_plays(spark, sf_dir)
    assert found.schema == PBP
    assert_same(found.select(*columns), duck.sql(C.ALL_SEASONS_PLAYS_SQL), ["game_id", "play_id"])


def test_seasons_are_stored_side_by_side(spark, sf_dir, monkeypatch):
    # Passes only once two seasons have come this far.
    both, clean = threading.Barrier(2), C.C.clean_season
    place = itertools.count()

    def noted(*season):
        if next(place) < 2:
            both.wait(timeout=30)
        return clean(*season)

    monkeypatch.setattr(C.C, "clean_season", noted)
    assert C.all_seasons_plays(spark, sf_dir).select("season").distinct().count() >= 2


def test_absent_and_broken_optional_tables_count_as_empty(spark, tmp_path, caplog):
    (tmp_path / "snap_counts.parquet").write_bytes(b"this is no Parquet file")
    found = scan_named_tables(spark, str(tmp_path), ("snap_counts", "advanced_games"))
    assert {name: rows.count() for name, rows in found.items()} == {"snap_counts": 0, "advanced_games": 0}
    assert caplog.text.count("taken as empty") == 2
