"""Joins of a large table to small dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    The count runs on the dimension alone. Beyond the bound the dimension is returned unmarked,
    and Spark plans a shuffled join instead (adaptive execution may still broadcast it once its
    real size is known).
    """
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def broadcast_within(dim: DataFrame, rows_at_most: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when a known upper bound on its rows is within ``max_rows``.

    Use it when the bound comes from a cheaper source than the dimension itself, e.g. the lookup
    table a dimension has exactly one row per.
    """
    return F.broadcast(dim) if rows_at_most <= max_rows else dim


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    rows_at_most: int | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a dimension onto a large ``df`` (left by default, so no row of ``df`` is lost).

    The dimension is broadcast when ``rows_at_most`` (or, without it, a count of the dimension)
    proves it small; otherwise both sides are shuffled on the key. The dimension's key must be
    unique, so that no row of ``df`` is repeated.
    """
    if rows_at_most is None:
        small = checked_broadcast(dim, max_rows)
    else:
        small = broadcast_within(dim, rows_at_most, max_rows)
    return df.join(small, on=on, how=how)


def small_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two tables that are both already aggregated to code level (a few rows per code).

    Neither side grows with the raw data, so no size check is spent on them: adaptive execution
    measures both at run time and broadcasts the smaller.
    """
    return left.join(right, on=on, how=how)
