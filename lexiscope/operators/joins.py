"""Joins against small side tables with a checked size.

Word lists and per-class totals are small, but nothing promises that.  A side
is broadcast only when its size is shown to be within a bound; otherwise the
join is left to Spark's planner (sort-merge or shuffled hash join, with
adaptive skew handling).

The bound is checked on the optimiser's size estimate of the side's plan (the
figure Spark itself uses to plan broadcasts), which for a file scan and the
filters, projections and aggregates over it never undercounts the data and
needs no job.  Only when no estimate is available is a bounded count run,
reading at most ``max_rows + 1`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(side: DataFrame) -> int | None:
    """The optimiser's size estimate of ``side`` in bytes, or None when it has none."""
    try:
        return int(str(side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def fits_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    size = estimated_bytes(side)
    if size is not None and size <= max_bytes:
        return True
    return side.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(side)`` when it is shown to be small, else ``side`` unchanged."""
    return F.broadcast(side) if fits_broadcast(side, max_rows, max_bytes) else side
