"""Broadcast decisions backed by a measured size bound.

A join side is broadcast only after a bounded probe proves it has at most
``max_rows`` rows; otherwise the join is left to Spark (sort-merge, or AQE's
runtime choice), so a dimension that grows with the data never lands whole on
every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
