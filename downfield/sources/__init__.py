"""Reading landed feed tables and resolving the stored row of every key."""

from downfield.sources.tables import (
    conform,
    empty_table,
    keep_first,
    keep_latest,
    nan_to_null,
    read_table,
    scan_named_tables,
    scan_season_range,
    stored_games,
    stored_player_weeks,
    stored_plays,
    table_path,
)

__all__ = [
    "conform",
    "empty_table",
    "keep_first",
    "keep_latest",
    "nan_to_null",
    "read_table",
    "scan_named_tables",
    "scan_season_range",
    "stored_games",
    "stored_player_weeks",
    "stored_plays",
    "table_path",
]
