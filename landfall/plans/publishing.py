"""Figures for publication: counts that hide single travellers, and counts completed for late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a released group of travellers has in common.
TRAITS = ("i94yr", "i94mon", "i94res", "i94addr", "gender", "age")


def anonymised_release(facts: DataFrame, k: int = 10) -> DataFrame:
    """Traveller counts in as much detail as leaves at least ``k`` travellers in every group.

    Groups that are too small at one level of detail are joined at the next: ages by tens, then
    without the destination state, then also without gender and age. Who is still in a small
    group after that is not released. ``facts`` has one row per record. Only the first level
    counts travellers; the others add up its groups, and carry along those already released.

    Records are dealt out before they are counted, so that no task holds its groups beside what
    made the records. Those with the same traits go out in shares, one for every four tasks: more of
    them are counted together, and a very large group is still spread. The groups are dealt out by
    what all levels but the last show, which leaves few together, however many travellers there are.
    Both use as many tasks as the session's shuffles, also where Spark would join small ones.
    """
    nothing = F.lit(None)
    coarser: list[dict[str, Column]] = [
        {"age": F.col("decade")},
        {"i94addr": nothing.cast("string")},
        {"gender": nothing.cast("string"), "age": nothing.cast("int"), "decade": nothing.cast("int")},
    ]
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    enough = F.col("travellers") >= k
    records = facts.withColumnRenamed("i94bir", "age")
    others = [c for c in records.columns if c not in TRAITS]
    share = F.pmod(F.xxhash64(F.lit(0), *others), F.lit(max(1, tasks // 4))).alias("share")
    dealt = records.select(share, *TRAITS).repartition(tasks, "share", *TRAITS)
    groups = dealt.groupBy(*TRAITS).agg(F.count("*").alias("travellers"))
    decade = (F.floor(F.col("age") / 10) * 10).try_cast("int")
    groups = groups.repartition(tasks, "i94yr", "i94mon", "i94res", "gender", decade)
    groups = groups.withColumns({"level": F.when(enough, 0), "decade": decade})
    for level, change in enumerate(coarser, 1):
        shown = {trait: F.when(F.col("level").isNull(), to).otherwise(F.col(trait)) for trait, to in change.items()}
        groups = groups.withColumns(shown).groupBy("level", "decade", *TRAITS)
        groups = groups.agg(F.sum("travellers").alias("travellers"))
        groups = groups.withColumn("level", F.coalesce("level", F.when(enough, level)))
    return groups.where("level is not null").select("level", *TRAITS, "travellers")


def completed_counts(backfill: DataFrame, current: DataFrame) -> DataFrame:
    """Arrivals per calendar month so far, and how many there will be once late records are in.

    Records can come with a later extract than that of their month. How much months have grown
    from one delay to the next, over all months seen at both, tells how much recent months will
    still grow (a chain-ladder estimate). A record counts once, with its earliest extract.
    Months are numbered through in between; everything after the first count is a few rows a month.
    """
    extract = F.col("i94yr").cast("long") * 12 + F.col("i94mon") - 1
    arrived = F.year("arrdate").cast("long") * 12 + F.month("arrdate") - 1
    rows = [
        table.select("cicid", extract.alias("extract"), arrived.alias("month"), F.lit(rank).alias("rank"))
        for rank, table in enumerate((current, backfill))
    ]
    rows = rows[0].union(rows[1]).where("extract is not null")
    first, last = rows.agg(F.min("extract"), F.max("extract")).first()
    once = rows.groupBy("cicid").agg(
        F.min("extract").alias("extract"), F.min_by("month", F.col("extract") * 2 + F.col("rank")).alias("month")
    )
    delay = F.col("extract") - F.col("month")
    cells = once.where((F.col("month") >= F.lit(first)) & (delay >= 0)).groupBy("month", delay.alias("delay"))
    cells = cells.agg(F.count("*").alias("n"))

    # A cell counts at its own delay and all later ones that its month has reached.
    reached = cells.select("delay", "n", F.explode(F.sequence("delay", F.lit(last) - F.col("month"))).alias("at"))
    before = F.sum(F.when(F.col("delay") < F.col("at"), F.col("n")))
    growth = reached.where("at > 0").groupBy("at").agg(F.log(F.sum("n") / before).alias("growth"))
    # Growth at a delay is still to come for the months that have not reached it.
    ahead = growth.select("growth", F.explode(F.sequence(F.lit(last) - F.col("at") + 1, F.lit(last))).alias("month"))
    ahead = ahead.groupBy("month").agg(F.sum("growth").alias("growth"))

    span = (first, last + 1) if first is not None else (0, 0)
    months = backfill.sparkSession.range(*span).withColumnRenamed("id", "month")
    delivered = F.coalesce("n", F.lit(0))
    return (
        months.join(cells.groupBy("month").agg(F.sum("n").alias("n")), "month", "left")
        .join(ahead, "month", "left")
        .select(
            F.floor(F.col("month") / 12).cast("int").alias("year"),
            (F.col("month") % 12 + 1).cast("int").alias("month"),
            delivered.alias("delivered"),
            (delivered * F.exp(F.coalesce("growth", F.lit(0.0)))).alias("estimated"),
        )
    )
