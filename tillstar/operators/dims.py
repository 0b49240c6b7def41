"""Joining fact rows to dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task. The store, product and calendar
# dimensions are fixed in size (hundreds to a few thousand rows); anything
# larger is left to the planner, which measures it at run time.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes; no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_dimension(dim: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when its estimated size proves it small.

    For a file scan the estimate comes from the files and filters never make it
    larger. Anything else is returned unchanged, and adaptive execution broadcasts
    it if its measured size turns out small.
    """
    return F.broadcast(dim) if estimated_bytes(dim) <= max_bytes else dim
