"""Broadcast decisions backed by a checked size.

A side is broadcast only when a row count proves it small; beyond the limit the plan is left to
Spark's shuffle joins, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows the library will broadcast.  Reference tables (tariff rules, schedule
# lines, group statistics) sit far below it; a fact table never does.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(df: DataFrame, row_bound: int,
                         limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when ``row_bound`` (a proven upper bound) is within ``limit``."""
    return F.broadcast(df) if row_bound <= limit else df


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Count ``df`` (expected to be a small reference or aggregated table) and broadcast it
    when the count is within ``limit``."""
    return broadcast_if_bounded(df, df.count(), limit)
