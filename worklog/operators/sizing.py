"""Broadcast only a side whose size has been checked.

``small_side`` counts at most ``max_rows + 1`` rows of a lookup table (a bounded
job over a small input) and hints a broadcast only under that bound.  Beyond it
the table is returned unhinted, so the planner and adaptive execution pick a
shuffle join instead of shipping an unbounded table to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
