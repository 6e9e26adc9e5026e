"""Null-safe column helpers matching the feeds' missing-value conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def flag(predicate: Column) -> Column:
    """A boolean that is false where the predicate is unknown (a comparison with NULL)."""
    return F.coalesce(predicate, F.lit(False))


def zero_if_null(x: Column | str) -> Column:
    """NULL as 0."""
    return F.coalesce(_c(x), F.lit(0))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, 0 when undefined (zero or NULL denominator, NULL numerator)."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0))


def truncate_to_long(x: Column | str) -> Column:
    """NULL as 0, then truncated toward zero to a whole number."""
    return F.coalesce(_c(x), F.lit(0.0)).cast("long")


def parse_gameday(x: Column | str) -> Column:
    """Parse 'YYYY-MM-DD' text into a date; malformed text raises under ANSI mode."""
    return F.to_date(_c(x), "yyyy-MM-dd")
