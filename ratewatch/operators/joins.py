"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", *,
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    The small side is counted first (one pass over it); at most ``max_rows``
    rows are broadcast, so ``big`` is not shuffled for the join. A larger
    side falls back to a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
