"""Projections: drop, select, rename and cast columns in one projection each."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.casts import whole_number


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns by name; names are matched without regard to case and may be absent."""
    return df.drop(*names)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (e.g. raw names with spaces to SQL-safe names) in one projection."""
    return df.withColumnsRenamed(dict(mapping))


def _is_int(target: T.DataType | str) -> bool:
    if isinstance(target, str):
        return target.strip().lower() in ("int", "integer")
    return isinstance(target, T.IntegerType)


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Cast many columns at once, keeping column order.

    Integer targets get the whole part of the value, truncated toward zero, and NULL for NaN,
    NULL and out-of-range values, so a bad number never fails the job. Other targets use
    ``try_cast``, which gives NULL where a value does not convert.
    """
    exprs = []
    for field in df.schema.fields:
        target = types.get(field.name)
        if target is None:
            exprs.append(F.col(f"`{field.name}`"))
            continue
        src = F.col(f"`{field.name}`")
        if _is_int(target):
            exprs.append(whole_number(src).alias(field.name))
        else:
            exprs.append(src.try_cast(target).alias(field.name))
    return df.select(*exprs)
