"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every task.  A key plus a few
# short attributes stays well under 100 MB at this size.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the join falls back to a
    shuffled sort-merge join, where adaptive execution can still split a hot
    key.  ``bound`` may name a table whose row count bounds ``df``'s (such as
    the dimension table behind a per-key aggregate of it); counting a plain
    Parquet table is answered from file footers.
    """
    if max_rows <= 0:
        return df
    probe = bound if bound is not None else df
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
