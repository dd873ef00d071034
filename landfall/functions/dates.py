"""Date functions: SAS day counts, calendar parts and admitted-until text."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.casts import whole_number

# Day 0 of SAS date values.
SAS_EPOCH = datetime.date(1960, 1, 1)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Day counts from 1960-01-01 that land in years 1 to 9999, the dates every reader of the tables
# (Python, pandas, SQL engines) can hold; a count outside them gives NULL instead of an error.
_MIN_DAYS = (datetime.date(1, 1, 1) - SAS_EPOCH).days
_MAX_DAYS = (datetime.date(9999, 12, 31) - SAS_EPOCH).days


def sas_date(col: Column | str) -> Column:
    """1960-01-01 plus the whole part of a SAS day count, as DATE; NULL stays NULL, and so does
    a count that would leave years 1 to 9999."""
    days = whole_number(col)
    return F.when(days.between(_MIN_DAYS, _MAX_DAYS), F.date_add(F.lit(SAS_EPOCH), days))


def sas_date_text(col: Column | str) -> Column:
    """A SAS day count as ISO text ``yyyy-MM-dd``; NULL stays NULL (0 -> 1960-01-01)."""
    return F.date_format(sas_date(col), "yyyy-MM-dd")


def date_parts(col: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: year, month, day, dayofweek (Sunday = 1), dayofyear."""
    c = _col(col)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "dayofweek": F.dayofweek(c),
        "dayofyear": F.dayofyear(c),
    }


def mmddyyyy_date(col: Column | str) -> Column:
    """The date spelled by exactly eight digits ``MMddyyyy``; NULL for any other text.

    Text such as ``D/S``, a short or long value, or an impossible day (``02302016``) gives NULL.
    """
    c = _col(col)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "MMddyyyy"))


def yyyymmdd_date(col: Column | str) -> Column:
    """The date spelled by exactly eight digits ``yyyyMMdd``; NULL for any other text."""
    c = _col(col)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
