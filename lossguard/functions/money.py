"""Exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossguard.schemas import ALERT_MONEY


def round_away_from_zero(amount: Column, scale: int = 2) -> Column:
    """Round a decimal away from zero to ``scale`` places.

    -2000.001 becomes -2000.01 and 0.001 becomes 0.01. ``round`` would give
    -2000.00, which can hide a breach of one cent, so floor and ceil are used
    on the exact decimal instead. The result is ``decimal(18,2)``.
    """
    return (
        F.when(amount < 0, F.floor(amount, F.lit(scale)))
        .otherwise(F.ceil(amount, F.lit(scale)))
        .cast(ALERT_MONEY)
    )


def breaches(net: Column, limit: Column) -> Column:
    """A rounded net result is a breach when it is a loss strictly above the limit."""
    return (net < 0) & (F.abs(net) > limit)
