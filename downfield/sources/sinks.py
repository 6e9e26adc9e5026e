"""Writing tables to shared storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sink_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               skip_empty: bool = True) -> bool:
    """Overwrite the Parquet table at `path`; an empty result writes nothing.

    Returns whether a write happened.
    """
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True
