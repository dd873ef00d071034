"""Readable labels for codes and bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_label(col: Column | str, labels: Mapping[int, str], other: str = "unknown") -> Column:
    """Label of an integer code; ``other`` for NULL or any unlisted code."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for code, label in labels.items():
        out = (F if out is None else out).when(c == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(other))


def age_band(col: Column | str) -> Column:
    """Age band of an age in years: 0-17, 18-34, 35-54, 55+, or unknown for NULL or negative."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull() | (c < 0), F.lit("unknown"))
        .when(c <= 17, F.lit("0-17"))
        .when(c <= 34, F.lit("18-34"))
        .when(c <= 54, F.lit("35-54"))
        .otherwise(F.lit("55+"))
    )


def climate_band(col: Column | str, bounds: tuple[float, float] = (10.0, 20.0)) -> Column:
    """cold below the first bound, mild up to the second, hot at or above it; unknown for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    low, high = bounds
    return (
        F.when(c.isNull(), F.lit("unknown"))
        .when(c < low, F.lit("cold"))
        .when(c < high, F.lit("mild"))
        .otherwise(F.lit("hot"))
    )
