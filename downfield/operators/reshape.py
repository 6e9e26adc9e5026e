"""Generic reshaping helpers: column guards, prefixes, pivots and chronological order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_columns(df: DataFrame, cols: Iterable[str], value: float = 0.0) -> DataFrame:
    """Add absent columns as `value` and replace NULL by `value` in present ones."""
    present = set(df.columns)
    return df.withColumns({
        c: (F.coalesce(F.col(c), F.lit(value)) if c in present else F.lit(value).cast("double"))
        for c in cols
    })


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column except `keep` with `prefix`."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(f"{prefix}{c}")
                       for c in df.columns])


def sort_chronological(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending order on `keys`, missing values last; for final output only."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def stack_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                  name_col: str, value_col: str) -> DataFrame:
    """Unpivot `cols` to (`name_col`, `value_col`) rows, keeping NULL values."""
    return df.unpivot(list(ids), [F.col(c).cast("double").alias(c) for c in cols],
                      name_col, value_col)


def union_seasons(frames: Sequence[DataFrame], schema=None) -> DataFrame:
    """Stack per-season tables by column name; a column absent in a season becomes NULL.

    With a declared `schema`, each season is first cast to it, so a column written as an
    integer in one season and a double in another unions cleanly.
    """
    if not frames:
        raise ValueError("no seasons to union")
    if schema is not None:
        fields = {f.name: f.dataType for f in schema.fields}
        frames = [df.select(*[F.col(f"`{c}`").cast(fields[c]).alias(c) if c in fields
                              else F.col(f"`{c}`") for c in df.columns]) for df in frames]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
