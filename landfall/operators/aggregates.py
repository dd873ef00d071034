"""Aggregations: counts, distinct values, grouped summaries and pivots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding ``COUNT(*)`` of ``df`` (partial counts are combined map-side)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly; NULL counts as one value."""
    return df.select(column).distinct()


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates and the left side's column names."""
    return left.union(right)


def avg_with_first_pair(
    df: DataFrame, key: str | Sequence[str], measure: str, pair: tuple[str, str],
    names: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Per key: mean of ``measure`` skipping NULLs, and one attribute pair.

    The pair is the smallest (first, second) text pair among the group's rows, taken as one
    struct so that the two values always come from the same row. This makes the choice
    deterministic, unlike ``first`` without an order.
    """
    a, b = pair
    out_measure, out_a, out_b = names or (measure, a, b)
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.avg(measure).alias(out_measure),
        F.min(F.struct(F.col(a).alias("a"), F.col(b).alias("b"))).alias("_pair"),
    ).select(*keys, out_measure, F.col("_pair.a").alias(out_a), F.col("_pair.b").alias(out_b))


def grouped_summary(
    df: DataFrame, key: str | Sequence[str], functions: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Per key, named aggregates: ``{output: (function, column)}``, e.g. ``("sum", "pop")``.

    Supported functions are ``min``, ``max``, ``sum``, ``avg``, ``count`` and ``first`` (taken as
    ``min``, so the result is deterministic).
    """
    makers = {
        "min": F.min, "max": F.max, "sum": F.sum, "avg": F.avg, "count": F.count, "first": F.min,
    }
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        *[makers[fn](F.col(f"`{col}`")).alias(out) for out, (fn, col) in functions.items()]
    )


def pivot_sum(
    df: DataFrame,
    key: str | Sequence[str],
    pivot_column: str,
    value: str,
    values: Iterable[str] | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """One column per pivot value holding the summed ``value``; empty cells are NULL.

    Listing ``values`` fixes the output schema and saves Spark a pass over the data to find
    them. ``names`` renames the pivot columns to SQL-safe names.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouped = df.groupBy(*keys)
    pivoted = (
        grouped.pivot(pivot_column, list(values)) if values is not None
        else grouped.pivot(pivot_column)
    ).agg(F.sum(value))
    return pivoted.withColumnsRenamed(dict(names)) if names else pivoted


def conditional_sum(value: Column, condition: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; NULL when no row meets it."""
    return F.sum(F.when(condition, value))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation of ``x`` and ``y``; NULL when either has no spread or there are
    fewer than two rows.

    Built from the population covariance and variances (both computed stably in one pass) with
    a guarded division, because ``corr`` raises on a zero variance when ANSI mode is on.
    """
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
