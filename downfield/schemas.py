"""Declared schemas of the landed feed tables and their keys.

The feeds carry no schema of their own, so each table is declared here: required columns
with their Spark types, in file order. Readers check a landed table against the declaration
and cast to it, so seasons written with drifting types union cleanly.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from 'name type, name type, ...' text."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEDULES = _struct(
    "game_id string, season int, game_type string, week int, gameday string, weekday string, "
    "gametime string, away_team string, away_score int, home_team string, home_score int, "
    "location string, total int, overtime double, old_game_id bigint, away_rest int, "
    "home_rest int, away_moneyline double, home_moneyline double, spread_line double, "
    "away_spread_odds double, home_spread_odds double, total_line double, "
    "total_under_odds double, total_over_odds double, div_game int, roof string, "
    "surface string, temp double, wind double, stadium_id string, stadium string, "
    "referee string, nfl_detail_id string, pff double, ftn double, fetched_at timestamp"
)

WEEKLY_STATS = _struct(
    "player_id string, player_name string, player_display_name string, position string, "
    "position_group string, recent_team string, season int, week int, season_type string, "
    "opponent_team string, completions double, attempts double, passing_yards double, "
    "passing_tds double, interceptions double, sacks double, sack_yards double, "
    "sack_fumbles double, sack_fumbles_lost double, passing_air_yards double, "
    "passing_yards_after_catch double, passing_first_downs double, passing_epa double, "
    "passing_2pt_conversions double, pacr double, dakota double, carries double, "
    "rushing_yards double, rushing_tds double, rushing_fumbles double, "
    "rushing_fumbles_lost double, rushing_first_downs double, rushing_epa double, "
    "rushing_2pt_conversions double, receptions double, targets double, "
    "receiving_yards double, receiving_tds double, receiving_fumbles double, "
    "receiving_fumbles_lost double, receiving_air_yards double, "
    "receiving_yards_after_catch double, receiving_first_downs double, receiving_epa double, "
    "receiving_2pt_conversions double, racr double, target_share double, "
    "air_yards_share double, wopr double, special_teams_tds double, fantasy_points double, "
    "fantasy_points_ppr double, fetched_at timestamp"
)

PBP = _struct(
    "play_id bigint, game_id string, home_team string, away_team string, season_type string, "
    "week int, season int, posteam string, posteam_type string, defteam string, "
    "side_of_field string, yardline_100 double, game_date string, drive_id bigint, "
    "qtr double, down double, time string, yrdln string, ydstogo double, desc string, "
    "play_type string, yards_gained double, shotgun double, no_huddle double, "
    "pass_length string, pass_location string, air_yards double, yards_after_catch double, "
    "run_location string, field_goal_result string, kick_distance double, "
    "extra_point_result string, epa double, wp double, wpa double, first_down double, "
    "touchdown double, pass_touchdown double, rush_touchdown double, interception double, "
    "fumble_lost double, complete_pass double, penalty double, penalty_team string, "
    "penalty_yards double, passer_player_id string, passer_player_name string, "
    "receiver_player_id string, receiver_player_name string, rusher_player_id string, "
    "rusher_player_name string, defense_coverage_type string, defense_man_zone_type string, "
    "n_offense double, n_defense double, fetched_at timestamp"
)

ADVANCED_GAMES = _struct(
    "game_id string, season int, week int, precipitation double, humidity double, "
    "field_condition string"
)

SNAP_COUNTS = _struct(
    "player_id string, season int, week int, team string, offense_snaps double, "
    "snap_percentage double, fetched_at timestamp"
)

SCHEMAS = {
    "schedules": SCHEDULES,
    "weekly_stats": WEEKLY_STATS,
    "pbp": PBP,
    "advanced_games": ADVANCED_GAMES,
    "snap_counts": SNAP_COUNTS,
}

# Natural keys of each feed; a fetch time distinguishes deliveries of the same key.
KEYS = {
    "schedules": ("game_id",),
    "weekly_stats": ("player_id", "season", "week"),
    "pbp": ("game_id", "play_id"),
    "advanced_games": ("game_id", "season", "week"),
    "snap_counts": ("player_id", "season", "week"),
}

FETCH_TIME = "fetched_at"
