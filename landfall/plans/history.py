"""Arrivals over several landed years: versions of a record, presence, stays and trends."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.casts import whole_number
from landfall.functions.dates import mmddyyyy_date, sas_date


def latest_versions(
    tables: Sequence[DataFrame], columns: Sequence[str] | None = None, key: str = "cicid"
) -> DataFrame:
    """One whole row per ``key`` over all tables: the one of the latest extract month.

    A record can be delivered in several extract months, and later versions know more. NULL months
    are earliest. If several tables hold the record for its latest month, the last of them counts.
    Versions are never mixed, so a NULL in the latest one stays NULL. ``columns`` (all by default)
    limits what is carried. One aggregate picks the row: versions meet in each task before the
    shuffle, and the result does not depend on the order in which rows are read.
    """
    columns = list(columns or tables[0].columns)
    others = [c for c in columns if c != key]
    versions = [
        t.select(
            key,
            F.struct(
                whole_number("i94yr").alias("_year"), whole_number("i94mon").alias("_month"),
                F.lit(rank).alias("_rank"), *others,
            ).alias("_version"),
        )
        for rank, t in enumerate(tables)
    ]
    latest = reduce(DataFrame.unionByName, versions).groupBy(key).agg(F.max("_version").alias("_version"))
    return latest.select(key, *[F.col(f"_version.{c}").alias(c) for c in others]).select(*columns)


def _stayed(history: DataFrame) -> DataFrame:
    """Records with an arrival day that do not leave before they arrive."""
    return history.filter(
        F.col("arrdate").isNotNull() & (F.col("depdate").isNull() | (F.col("depdate") >= F.col("arrdate")))
    )


def travellers_present_by_state(history: DataFrame) -> DataFrame:
    """Per destination state and day with arrivals or departures: both, and who is present after it.

    Each record is two events, summed per state and day before the shuffle; the running balance is
    taken over these few rows. NULL is a state of its own.
    """
    left = F.col("depdate").isNotNull().cast("bigint")
    events = _stayed(history).select(
        F.col("i94addr").alias("state_code"),
        F.inline(F.array(
            F.struct(F.col("arrdate").alias("day"), F.lit(1).cast("bigint").alias("arrived"),
                     F.lit(0).cast("bigint").alias("departed")),
            F.struct(F.col("depdate").alias("day"), F.lit(0).cast("bigint").alias("arrived"),
                     left.alias("departed")),
        )),
    ).filter(F.col("day").isNotNull())
    days = events.groupBy("state_code", "day").agg(
        F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed")
    )
    so_far = Window.partitionBy("state_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("present", F.sum(F.col("arrived") - F.col("departed")).over(so_far))


def stay_survival_by_visa(history: DataFrame) -> DataFrame:
    """Per visa class and length of stay at which someone left: the product-limit estimate.

    Travellers without a departure are counted as staying until the last day seen in any record.
    Records are first counted per class, arrival day and length, so the windows run over those counts.
    """
    rows = _stayed(history)
    counts = rows.groupBy(
        "visatype",
        F.date_diff("depdate", "arrdate").alias("days"),
        F.when(F.col("depdate").isNull(), F.col("arrdate")).alias("since"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.greatest("arrdate", "depdate")).alias("last_day"),
    ).checkpoint()
    end = counts.agg(F.max("last_day")).first()[0]
    lengths = counts.groupBy(
        "visatype", F.coalesce("days", F.date_diff(F.lit(end).cast("date"), "since")).alias("days")
    ).agg(
        F.sum("records").alias("records"),
        F.coalesce(F.sum(F.when(F.col("since").isNull(), F.col("records"))), F.lit(0)).alias("departures"),
    )
    longer = Window.partitionBy("visatype").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("visatype").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    staying = 1 - F.col("departures") / F.col("at_risk")
    return (
        lengths.withColumn("at_risk", F.sum("records").over(longer))
        .filter("departures > 0")
        .select("visatype", "days", "at_risk", "departures", F.product(staying).over(shorter).alias("share_staying"))
    )


def visa_class_trend(facts: DataFrame) -> DataFrame:
    """Per visa class and landed extract month: arrivals, those a year before, and the change.

    Every class has a row for every landed month, with 0 where it has no arrivals. The comparison is
    NULL only if the earlier month was not landed.
    """
    counts = facts.groupBy("visatype", "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals")).checkpoint()
    landed = counts.select("i94yr", "i94mon").distinct().collect()  # one row per extract month
    if not landed:
        return counts.select("*", F.lit(None).cast("bigint").alias("prev_year_arrivals"),
                             F.lit(None).cast("bigint").alias("change"))
    months = F.array(*[
        F.struct(F.lit(m.i94yr).cast("int").alias("i94yr"), F.lit(m.i94mon).cast("int").alias("i94mon")) for m in landed
    ])
    none = F.lit(0).cast("bigint").alias("arrivals")
    grid = counts.select("visatype").distinct().select("visatype", F.inline(months)).select("*", none)
    filled = grid.union(counts).groupBy("visatype", "i94yr", "i94mon").agg(F.sum("arrivals").alias("arrivals"))
    nothing = F.lit(None).cast("bigint")
    a_year_on = filled.filter("i94yr is not null").select(
        "visatype", F.expr("i94yr + 1").alias("i94yr"), "i94mon", nothing.alias("arrivals"), F.col("arrivals").alias("before")
    )
    return (
        filled.select("*", nothing.alias("before")).union(a_year_on)
        .groupBy("visatype", "i94yr", "i94mon")
        .agg(F.max("arrivals").alias("arrivals"), F.max("before").alias("prev_year_arrivals"))
        .filter("arrivals is not null")
        .withColumn("change", F.col("arrivals") - F.col("prev_year_arrivals"))
    )


#: Raw columns that `overdue_departures` needs.
OVERDUE_COLUMNS = ("cicid", "i94res", "i94port", "visatype", "arrdate", "depdate", "dtaddto")


def overdue_departures(latest: DataFrame, as_of: datetime.date = datetime.date(2016, 12, 31)) -> DataFrame:
    """Travellers without a departure whose admitted-until date lies before ``as_of``.

    ``latest`` holds one raw version per record. Records without a readable date are no cases.
    """
    until, day = mmddyyyy_date("dtaddto"), F.lit(as_of)
    return latest.filter(F.col("depdate").isNull()).select(
        "cicid", whole_number("i94res").alias("country_code"), "i94port", "visatype",
        sas_date("arrdate").alias("arrival_date"), until.alias("admitted_until"),
        F.date_diff(day, until).alias("days_overdue"),
    ).filter("days_overdue > 0")


def change_feed(old: DataFrame, new: DataFrame, key: str = "cicid") -> DataFrame:
    """What turns snapshot ``old`` into ``new``: inserted, deleted and updated rows.

    Both may repeat rows; equal keys are copies. A row is updated when any column differs, NULL being
    equal to NULL only. Deleted rows come with their old values. Both snapshots are reduced in one
    aggregate, whose partial step removes copies, and no join is needed.
    """
    row = F.struct(*new.columns)
    sides = old.select(key, row.alias("old"), F.lit(None).alias("new")).unionByName(
        new.select(key, F.lit(None).alias("old"), row.alias("new"))
    )
    pairs = sides.groupBy(key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changed = pairs.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*")
