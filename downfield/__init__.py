"""downfield: Spark-native feature engineering and betting backtests for football panel data.

The package turns landed feed tables (schedules, weekly player statistics, play-by-play and
optional per-game extras) into stored, cleaned tables, team-game and player-week feature
tables, a game-level matchup table, walk-forward model predictions and a settled bet ledger.
Every operator is a function from DataFrames to DataFrames so Catalyst plans each job whole.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
