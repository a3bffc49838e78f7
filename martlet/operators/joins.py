"""The size check in front of every broadcast join.

A dimension is broadcast only after its row count has been measured and found
within a limit; beyond the limit the caller takes a shuffled join (with
adaptive execution splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Row limit for broadcasting a dimension: a million narrow rows are a few tens of MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Count ``df`` (one job over a dimension) and compare with the limit."""
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit

