"""Text recoding and country-name alignment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values on an exact, case-sensitive match; others and NULL pass through.

    The rules apply at once, as one CASE expression, so no rule sees another rule's output.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return c
    out = None
    for old, new in mapping.items():
        out = (F if out is None else out).when(c == F.lit(old), F.lit(new))
    return out.otherwise(c)


def align_name(col: Column | str, aliases: Mapping[str, str]) -> Column:
    """Upper-case a country name (full Unicode) and then apply upper-case aliases."""
    c = F.col(col) if isinstance(col, str) else col
    return recode(F.upper(c), aliases)
