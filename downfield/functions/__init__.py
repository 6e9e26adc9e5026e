"""Column-level functions: odds conversion, null-safe arithmetic and date parsing."""

from downfield.functions.columns import (
    flag,
    parse_gameday,
    ratio_or_zero,
    truncate_to_long,
    zero_if_null,
)
from downfield.functions.odds import decimal_odds, implied_probability

__all__ = [
    "decimal_odds",
    "flag",
    "implied_probability",
    "parse_gameday",
    "ratio_or_zero",
    "truncate_to_long",
    "zero_if_null",
]
