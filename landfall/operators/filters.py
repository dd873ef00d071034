"""Row filters written in the form that the Parquet scan can push down."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keep rows of one calendar year.

    A text column is matched by prefix (``startswith``), which Parquet pushes down as a string
    predicate; a date column is matched by a half-open date range, which is also pushed down.
    Neither casts the column, since a cast would block the pushdown.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return df.filter(c.startswith(str(year)))
    return df.filter(
        (c >= F.lit(datetime.date(year, 1, 1))) & (c < F.lit(datetime.date(year + 1, 1, 1)))
    )


def filter_present_equals(df: DataFrame, required: str, column: str, value) -> DataFrame:
    """Keep rows where ``required`` is not NULL and ``column`` equals ``value``.

    A NULL in either column drops the row.
    """
    return df.filter(F.col(required).isNotNull() & (F.col(column) == F.lit(value)))
