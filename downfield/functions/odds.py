"""American betting odds as probabilities and decimal payouts.

An American price o > 0 pays o per 100 staked; o < 0 must be staked to win 100. Both
conversions keep the bookmaker's margin. All functions are native Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_probability(odds: Column | str) -> Column:
    """100 / (o + 100) for o > 0, otherwise |o| / (|o| + 100); NULL stays NULL."""
    o = F.col(odds) if isinstance(odds, str) else odds
    return (F.when(o > 0, F.lit(100.0) / (o + 100.0))
             .when(o.isNotNull(), F.abs(o) / (F.abs(o) + 100.0)))


def decimal_odds(odds: Column | str) -> Column:
    """o / 100 + 1 for o > 0, 100 / |o| + 1 for o < 0, NULL for 0 or NULL."""
    o = F.col(odds) if isinstance(odds, str) else odds
    return (F.when(o > 0, o / 100.0 + 1.0)
             .when(o < 0, F.lit(100.0) / F.abs(o) + 1.0))
