"""Climate queries over the city temperature export: trends, normals, gap filling, clusters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.names import align_name, recode
from landfall.operators.aggregates import pearson
from landfall.operators.ordering import with_global_index
from landfall.operators.ranking import top_with_ties
from landfall.schemas import LOOKUP_NAME_ALIASES, WEATHER_NAME_ALIASES

SERIES = ("City", "Country", "Latitude", "Longitude")


def _year(dt: str = "dt") -> Column:
    return F.substring(dt, 1, 4).try_cast("int")


def _month(dt: str = "dt") -> Column:
    return F.substring(dt, 6, 2).try_cast("int")


def yearly_country_means(
    temperatures: DataFrame, aliases: Mapping[str, str] = WEATHER_NAME_ALIASES
) -> DataFrame:
    """Per aligned country and year: non-NULL readings and their mean (all rows count)."""
    rows = temperatures.select(
        align_name("Country", aliases).alias("country"), _year().alias("year"),
        "AverageTemperature",
    )
    return rows.groupBy("country", "year").agg(
        F.count("AverageTemperature").alias("readings"),
        F.avg("AverageTemperature").alias("mean_temperature"),
    )


def country_temperature_trend(
    temperatures: DataFrame, aliases: Mapping[str, str] = WEATHER_NAME_ALIASES
) -> DataFrame:
    """Yearly mean temperature per country and its change from the year before.

    The previous year is found with a range frame of exactly one year, so a missing year gives
    NULL instead of an older year's mean.
    """
    yearly = yearly_country_means(temperatures, aliases)
    w = Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    return yearly.withColumn(
        "change", F.col("mean_temperature") - F.first("mean_temperature").over(w)
    )


def warmest_month_by_country(
    temperatures: DataFrame, aliases: Mapping[str, str] = WEATHER_NAME_ALIASES
) -> DataFrame:
    """Per country, the calendar month(s) with the highest mean over all years; ties kept."""
    monthly = temperatures.select(
        align_name("Country", aliases).alias("country"), _month().alias("month"),
        "AverageTemperature",
    ).groupBy("country", "month").agg(F.avg("AverageTemperature").alias("mean_temperature"))
    ranked = top_with_ties(
        monthly.filter(F.col("mean_temperature").isNotNull()),
        ["country"], "mean_temperature", 1, "_rank",
    )
    return ranked.select("country", "month", "mean_temperature")


def country_warming_slope(
    temperatures: DataFrame,
    first_year: int = 1950,
    last_year: int = 2012,
    aliases: Mapping[str, str] = WEATHER_NAME_ALIASES,
) -> DataFrame:
    """Least-squares warming trend of yearly country means, in degrees per decade.

    Only whole years from ``first_year`` to ``last_year`` are used; the text range on ``dt`` is
    pushed down to the scan. Each year weighs once, whatever its number of readings.
    """
    in_range = temperatures.filter(
        (F.col("dt") >= F.lit(f"{first_year:04d}")) & (F.col("dt") < F.lit(f"{last_year + 1:04d}"))
    )
    yearly = yearly_country_means(in_range, aliases).filter(
        F.col("mean_temperature").isNotNull()
    )
    return yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("years"),
        (F.regr_slope("mean_temperature", F.col("year").cast("double")) * 10)
        .alias("slope_per_decade"),
    ).withColumn(
        "slope_per_decade", F.when(F.col("years") >= 2, F.col("slope_per_decade"))
    )


def temperature_gap_fill(temperatures: DataFrame) -> DataFrame:
    """Fill missing monthly readings by linear interpolation within each city series.

    Repeats are removed first. A missing month takes the straight line between the nearest
    earlier and later readings of the same series; months without readings on both sides stay
    NULL. Each series is at most one row per month, so its window stays small.
    """
    key = ["dt", *SERIES]
    rows = temperatures.dropDuplicates(key).select(
        *key, "AverageTemperature",
        (_year() * 12 + _month()).alias("_m"),
    )
    t = F.col("AverageTemperature")
    seen_m = F.when(t.isNotNull(), F.col("_m"))
    # Both frames grow from the start of their order, so each row is added once.
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    after = series.orderBy(F.desc("_m")).rowsBetween(Window.unboundedPreceding, -1)
    t0, m0 = F.last(t, ignorenulls=True).over(before), F.last(seen_m, ignorenulls=True).over(before)
    t1, m1 = F.last(t, ignorenulls=True).over(after), F.last(seen_m, ignorenulls=True).over(after)
    line = t0 + (t1 - t0) * (F.col("_m") - m0) / (m1 - m0)
    filled = rows.withColumn("_line", F.when(t.isNull(), line))
    return filled.select(
        *key,
        F.coalesce(t, F.col("_line")).alias("temperature"),
        (t.isNull() & F.col("_line").isNotNull()).alias("filled"),
    )


def monthly_normals(temperatures: DataFrame) -> DataFrame:
    """Per city series: the mean reading of each calendar month over all years (m1..m12).

    Repeats are removed first; series lacking any month are left out.
    """
    rows = temperatures.dropDuplicates(["dt", *SERIES]).select(
        *SERIES, _month().alias("month"), "AverageTemperature"
    )
    normals = rows.groupBy(*SERIES).agg(*[
        F.avg(F.when(F.col("month") == m, F.col("AverageTemperature"))).alias(f"m{m}")
        for m in range(1, 13)
    ])
    complete = F.lit(True)
    for m in range(1, 13):
        complete = complete & F.col(f"m{m}").isNotNull()
    return normals.filter(complete)


def home_season_correlation(
    fact: DataFrame, temperatures: DataFrame, country_codes: DataFrame,
    weather_aliases: Mapping[str, str] = WEATHER_NAME_ALIASES,
    lookup_aliases: Mapping[str, str] = LOOKUP_NAME_ALIASES,
) -> DataFrame:
    """Per country of residence, how its monthly arrivals follow the temperature at home.

    The twelve normals of the country (means of all readings of a calendar month) are correlated with
    its arrivals per calendar month, 0 where there are none; positive means that people travel when
    home is warm. NULL when either side is constant. Countries without all twelve normals are left
    out. Arrivals are counted per code and month before anything is joined.
    """
    normals = temperatures.select(
        align_name("Country", weather_aliases).alias("country"), _month().alias("month"), "AverageTemperature"
    ).filter(F.col("month").between(1, 12)).groupBy("country", "month").agg(F.avg("AverageTemperature").alias("normal"))
    lookup = country_codes.select(
        F.col("Code").try_cast("int").alias("country_code"), recode("I94CTRY", lookup_aliases).alias("country")
    )
    counts = fact.groupBy(F.col("i94res").alias("country_code"), F.month("arrdate").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("country_code").agg(F.sum("n").alias("arrivals"))
    months = lookup.join(totals, "country_code").join(normals.filter("normal is not null"), "country")
    months = months.join(counts, ["country_code", "month"], "left")
    return months.groupBy("country_code", "country", "arrivals").agg(
        F.count(F.lit(1)).alias("months"), pearson(F.col("normal"), F.coalesce("n", F.lit(0))).alias("correlation")
    ).filter("months = 12").drop("months")


def _distances(centres: Sequence[Sequence[float]]) -> Column:
    """Euclidean distance from the ``_profile`` array to each centre, as an array.

    The centres travel as one array literal, and the squares are summed month by month from 0,
    so every task computes the same numbers for the same profile.
    """
    literal = F.lit([[float(v) for v in centre] for centre in centres])

    def distance(centre: Column) -> Column:
        squares = F.zip_with(centre, F.col("_profile"), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(literal, distance)


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index (the first smallest distance)."""
    d = _distances(centres)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def city_climate_clusters(
    temperatures: DataFrame, k: int = 5, max_rounds: int = 1000
) -> DataFrame:
    """Cluster cities by their twelve monthly normals with k-means, until no city moves.

    Start centres are the profiles at positions floor(j * n / k) of the cities sorted by mean
    profile (ties by the series key). Each round assigns every city to its nearest centre (ties to
    the lower index) and moves each centre to the mean of its cities; an empty cluster keeps its
    centre. The profiles are checkpointed once; each round is one aggregate job whose only
    output is k centres and a count of moved cities, and the centres travel to the tasks inside
    the expression, so no table is joined or broadcast.
    """
    months = [f"m{m}" for m in range(1, 13)]
    profile_mean = sum((F.col(c) for c in months[1:]), F.col(months[0])) / 12
    profiles = monthly_normals(temperatures).withColumns(
        {"_mean": profile_mean, "_profile": F.array(*[F.col(c) for c in months])}
    )
    indexed = with_global_index(profiles, ["_mean", *SERIES], "_pos").checkpoint()
    n = indexed.count()
    if n == 0:
        return indexed.select(*SERIES, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    starts = sorted({(j * n) // k for j in range(k)})
    start_rows = {
        r["_pos"]: [r[c] for c in months]
        for r in indexed.filter(F.col("_pos").isin(starts)).select("_pos", *months).collect()
    }
    centres = [start_rows[(j * n) // k] for j in range(k)]
    previous = None
    for _ in range(max_rounds):
        current = _nearest(centres)
        moved = (
            F.sum(F.when(current != previous, 1).otherwise(0)) if previous is not None else F.lit(None)
        )
        rows = (
            indexed.withColumn("_c", current)
            .groupBy("_c")
            .agg(*[F.avg(c).alias(c) for c in months], moved.alias("_moved"))
            .collect()
        )
        new_centres = [list(c) for c in centres]
        moved_total = 0
        for r in rows:
            new_centres[r["_c"]] = [r[c] for c in months]
            moved_total += r["_moved"] or 0
        if previous is not None and moved_total == 0:
            final, centres = current, new_centres
            break
        previous, centres = current, new_centres
    else:
        raise RuntimeError(f"k-means did not settle within {max_rounds} rounds")
    return indexed.withColumn("cluster", final).select(
        *SERIES,
        F.col("cluster").alias("cluster"),
        F.element_at(_distances(centres), F.col("cluster") + 1).alias("distance"),
    )
