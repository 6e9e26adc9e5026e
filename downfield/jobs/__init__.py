"""Runnable jobs: each takes (spark, data_dir) and returns the DataFrame it computes.

`data_dir` holds the landed tables as `<name>.parquet` (schedules, weekly_stats, pbp,
advanced_games). Jobs are lazy: nothing runs until the caller writes or collects.
"""
