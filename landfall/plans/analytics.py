"""Analytic queries over the arrivals fact and its dimensions.

Every query aggregates the fact down to its grouping keys before it joins a dimension, so joins
run between small, pre-aggregated tables and the fact is never shuffled whole. Counts and sums
combine partially inside each task, so a port or country holding a large share of all rows does
not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import date_parts
from landfall.functions.labels import age_band, climate_band, code_label
from landfall.operators.aggregates import pearson
from landfall.operators.joins import lookup_join, small_join
from landfall.operators.ranking import top_with_ties
from landfall.schemas import CLIMATE_BOUNDS, MODE_LABELS, RACES


def _rows():
    """COUNT(*) of a group."""
    return F.count(F.lit(1))


def busiest_port_by_month(
    fact: DataFrame, k: int = 1, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Per extract month, the port(s) with the most arrivals; tied ports share a rank.

    Returns every (month, port) whose rank is at most ``k``, so a month may have more than ``k``
    rows. ``year`` and ``month`` restrict it to one extract month; on a staged fact that filter
    prunes the other month folders.
    """
    if year is not None:
        fact = fact.filter(F.col("i94yr") == year)
    if month is not None:
        fact = fact.filter(F.col("i94mon") == month)
    counts = fact.groupBy("i94yr", "i94mon", "i94port").agg(_rows().alias("arrivals"))
    return top_with_ties(counts, ["i94yr", "i94mon"], "arrivals", k, "port_rank").select(
        "i94yr", "i94mon", "i94port", "arrivals", "port_rank"
    )


def open_departures_by_month(fact: DataFrame) -> DataFrame:
    """Per extract month: arrivals, those without a recorded departure, and their share."""
    return fact.groupBy("i94yr", "i94mon").agg(
        _rows().alias("arrivals"),
        F.count(F.when(F.col("depdate").isNull(), 1)).alias("open"),
    ).withColumn("open_share", F.col("open") / F.col("arrivals"))


def arrivals_by_mode_month(fact: DataFrame) -> DataFrame:
    """Arrivals per extract month and readable transport mode (unknown for NULL or other)."""
    return fact.groupBy(
        "i94yr", "i94mon", code_label("i94mode", MODE_LABELS).alias("mode")
    ).agg(_rows().alias("arrivals"))


def gender_share_by_country(fact: DataFrame) -> DataFrame:
    """Per residence code: female, male, other and unknown counts and the female share.

    Gender is compared exactly (``f`` is not ``F``); the share is among female and male rows.
    """
    g = F.col("gender")
    out = fact.groupBy(F.col("i94res").alias("country_code")).agg(
        _rows().alias("arrivals"),
        F.count(F.when(g == "F", 1)).alias("female"),
        F.count(F.when(g == "M", 1)).alias("male"),
        F.count(F.when(~g.isin("F", "M"), 1)).alias("other"),
        F.count(F.when(g.isNull(), 1)).alias("unknown"),
    )
    both = F.col("female") + F.col("male")
    return out.withColumn("female_share", F.when(both > 0, F.col("female") / both))


def age_bands_by_port(fact: DataFrame) -> DataFrame:
    """Arrivals per port of entry and age band (0-17, 18-34, 35-54, 55+, unknown)."""
    return fact.groupBy("i94port", age_band("i94bir").alias("age_band")).agg(
        _rows().alias("arrivals")
    )


def daily_port_running_total(fact: DataFrame) -> DataFrame:
    """Arrivals per port and arrival day, with the port's running total within the month.

    The window runs over the per-day counts, whose size is bounded by ports times days.
    """
    daily = fact.groupBy("i94port", F.col("arrdate").alias("arrival_date")).agg(
        _rows().alias("arrivals")
    )
    w = (
        Window.partitionBy("i94port", F.trunc("arrival_date", "month"))
        .orderBy("arrival_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("arrivals").over(w))


def airline_share_by_port(fact: DataFrame) -> DataFrame:
    """The leading airline(s) of each port and their share of all the port's arrivals.

    The port total includes rows without an airline; ports whose rows all lack one are left out.
    """
    counts = fact.groupBy("i94port", "airline").agg(_rows().alias("airline_arrivals"))
    with_total = counts.withColumn(
        "port_arrivals", F.sum("airline_arrivals").over(Window.partitionBy("i94port"))
    ).filter(F.col("airline").isNotNull())
    top = top_with_ties(with_total, ["i94port"], "airline_arrivals", 1, "_rank")
    return top.select(
        "i94port", "airline", "airline_arrivals", "port_arrivals",
        (F.col("airline_arrivals") / F.col("port_arrivals")).alias("share"),
    )


def arrivals_rollup_port_month(fact: DataFrame) -> DataFrame:
    """Arrival counts per (year, month, port), then per month, per year and overall.

    ``level`` counts the rolled-up columns: 0 for detail rows up to 3 for the grand total.
    """
    counts = fact.groupBy("i94yr", "i94mon", "i94port").agg(_rows().alias("arrivals"))
    return counts.rollup("i94yr", "i94mon", "i94port").agg(
        (F.grouping("i94yr") + F.grouping("i94mon") + F.grouping("i94port"))
        .cast("int").alias("level"),
        F.sum("arrivals").alias("arrivals"),
    ).select("i94yr", "i94mon", "i94port", "level", "arrivals")


def arrivals_cube_visa_mode(fact: DataFrame) -> DataFrame:
    """Arrival counts for every visa and mode combination with all subtotals.

    ``all_visa``/``all_mode`` mark subtotal rows, so a NULL mode of real rows stays apart from
    the all-modes subtotal.
    """
    counts = fact.groupBy("i94visa", "i94mode").agg(_rows().alias("arrivals"))
    return counts.cube("i94visa", "i94mode").agg(
        (F.grouping("i94visa") == 1).alias("all_visa"),
        (F.grouping("i94mode") == 1).alias("all_mode"),
        F.sum("arrivals").alias("arrivals"),
    )


def port_month_over_month(fact: DataFrame) -> DataFrame:
    """Per port and extract month: arrivals and the change from the previous calendar month.

    The previous month is found by a range frame on a month number, so a gap month gives NULL
    rather than the last month that had rows.
    """
    counts = fact.groupBy("i94port", "i94yr", "i94mon").agg(_rows().alias("arrivals"))
    month_no = F.col("i94yr").cast("bigint") * 12 + F.col("i94mon")
    w = Window.partitionBy("i94port").orderBy(month_no).rangeBetween(-1, -1)
    return counts.withColumn("prev_arrivals", F.sum("arrivals").over(w)).withColumn(
        "change", F.col("arrivals") - F.col("prev_arrivals")
    )


def visa_mix_by_port(fact: DataFrame) -> DataFrame:
    """Share of each visa class (exact text) among a port's arrivals."""
    counts = fact.groupBy("i94port", "visatype").agg(_rows().alias("arrivals"))
    return counts.withColumn(
        "port_arrivals", F.sum("arrivals").over(Window.partitionBy("i94port"))
    ).withColumn("share", F.col("arrivals") / F.col("port_arrivals"))


def top_residences_by_port(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per port, the residence countries sending the most arrivals: top ``k`` with ties."""
    counts = fact.groupBy("i94port", F.col("i94res").alias("country_code")).agg(
        _rows().alias("arrivals")
    )
    return top_with_ties(counts, ["i94port"], "arrivals", k, "residence_rank")


def stay_length_by_visa(fact: DataFrame) -> DataFrame:
    """Length of stay in days per visa class: count, exact median, mean and longest.

    Rows without a departure or departing before arrival are left out. The exact median keeps a
    count per distinct stay length in each task, which stays small since stays are whole days.
    """
    stays = fact.filter(
        F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
        & (F.col("depdate") >= F.col("arrdate"))
    ).select("visatype", F.datediff("depdate", "arrdate").alias("stay"))
    return stays.groupBy("visatype").agg(
        _rows().alias("stays"),
        F.median("stay").cast("double").alias("median_stay_days"),
        F.avg("stay").alias("mean_stay_days"),
        F.max("stay").alias("max_stay_days"),
    )


def port_peak_times(fact: DataFrame, part: str = "dayofweek") -> DataFrame:
    """Each port's total arrivals and the calendar value(s) with most arrivals, ties kept.

    ``part`` is a column of the dates dimension (year, month, day, dayofweek, dayofyear). The
    dimension holds exactly these attributes of every arrival day, so the value is computed from
    ``arrdate`` directly instead of joining the fact to the dimension.
    """
    parts = date_parts("arrdate")
    if part not in parts:
        raise ValueError(f"unknown calendar attribute {part!r}")
    counts = (
        fact.filter(F.col("arrdate").isNotNull())
        .groupBy("i94port", parts[part].alias("period"))
        .agg(_rows().alias("arrivals"))
    )
    with_total = counts.withColumn(
        "port_arrivals", F.sum("arrivals").over(Window.partitionBy("i94port"))
    )
    return top_with_ties(with_total, ["i94port"], "arrivals", 1, "_rank").select(
        "i94port", "period", "arrivals", "port_arrivals"
    )


def median_age_by_country(
    fact: DataFrame,
    weather: DataFrame,
    age: Column | str = "i94bir",
    country: str = "i94res",
) -> DataFrame:
    """Exact median traveller age per country code, with the country name.

    ``country`` is the residence code by default (``"i94cit"`` groups by citizenship); ``age`` is
    the age column or any expression, e.g. extract year minus birth year. Rows without an age are
    left out; -1 and 0 are ages. The median keeps a count per distinct age in each task, so it
    needs no sort of the rows and stays small for any number of rows.
    """
    years = F.col(age) if isinstance(age, str) else age
    ages = fact.select(F.col(country).alias("country_code"), years.alias("_age")).filter(
        F.col("_age").isNotNull()
    ).groupBy("country_code").agg(
        _rows().alias("travellers"),
        F.median("_age").cast("double").alias("median_age"),
    )
    names = weather.select(F.col("country_code").try_cast("int").alias("country_code"), "country")
    return small_join(ages, names, "country_code").select(
        "country_code", "country", "travellers", "median_age"
    )


def arrivals_by_climate(
    fact: DataFrame,
    weather: DataFrame,
    bounds: tuple[float, float] = CLIMATE_BOUNDS,
    country: str = "i94res",
) -> DataFrame:
    """Arrivals by the climate band of the country of residence (or ``country="i94cit"``,
    citizenship): cold, mild, hot or unknown."""
    per_code = fact.groupBy(F.col(country).alias("code")).agg(_rows().alias("arrivals"))
    temps = weather.select(F.col("country_code").try_cast("int").alias("code"), "temperature")
    banded = small_join(per_code, temps, "code").withColumn(
        "band", climate_band("temperature", bounds)
    )
    return banded.groupBy("band").agg(
        F.count("code").alias("countries"), F.sum("arrivals").alias("arrivals")
    )


def climate_arrivals_correlation(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson correlation of residence countries' mean temperature with their arrivals.

    Over codes with a known temperature; also the arrival-weighted mean temperature.
    """
    per_code = fact.groupBy("i94res").agg(_rows().alias("arrivals"))
    temps = weather.filter(F.col("temperature").isNotNull()).select(
        F.col("country_code").try_cast("int").alias("i94res"), "temperature"
    )
    joined = small_join(per_code, temps, "i94res", how="inner")
    return joined.agg(
        F.count(F.lit(1)).alias("countries"),
        pearson(F.col("temperature"), F.col("arrivals").cast("double")).alias("correlation"),
        (F.sum(F.col("temperature") * F.col("arrivals")) / F.sum("arrivals"))
        .alias("weighted_mean_temperature"),
    )


def monthly_arrivals_by_country(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Arrivals per calendar month of arrival (not extract month) and residence country."""
    counts = fact.groupBy(
        F.year("arrdate").alias("arrival_year"),
        F.month("arrdate").alias("arrival_month"),
        F.col("i94res").alias("country_code"),
    ).agg(_rows().alias("arrivals"))
    names = weather.select(F.col("country_code").try_cast("int").alias("country_code"), "country")
    return small_join(counts, names, "country_code").select(
        "arrival_year", "arrival_month", "country_code", "country", "arrivals"
    )


def citizenship_residence_pairs(fact: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Arrivals whose citizenship differs from residence, per (citizenship, residence) pair."""
    pairs = fact.filter(
        F.col("i94cit").isNotNull() & (F.col("i94cit") != F.col("i94res"))
    ).groupBy(
        F.col("i94cit").alias("citizenship_code"), F.col("i94res").alias("residence_code")
    ).agg(_rows().alias("arrivals"))
    names = country_codes.select(F.col("Code").try_cast("int").alias("code"), "I94CTRY")
    cit = names.withColumnsRenamed(
        {"code": "citizenship_code", "I94CTRY": "citizenship_country"}
    )
    res = names.withColumnsRenamed({"code": "residence_code", "I94CTRY": "residence_country"})
    return (
        small_join(small_join(pairs, cit, "citizenship_code"), res, "residence_code")
        .select("citizenship_code", "residence_code", "citizenship_country",
                "residence_country", "arrivals")
    )


def arrivals_by_state(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Arrivals per destination code (exact text, NULL as one row) beside the state's residents.

    Travellers' own race is not recorded, so the race columns are the state's residents.
    """
    counts = fact.groupBy(F.col("i94addr").alias("state_code")).agg(_rows().alias("arrivals"))
    dim = states.select(
        "state_code", "state", "total_population", *[c for _, c in RACES]
    )
    return small_join(counts, dim, "state_code").select(
        "state_code", "state", "arrivals", "total_population", *[c for _, c in RACES]
    )


def arrivals_per_capita_by_state(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Arrivals declaring each state per 100,000 of its residents, one row per state."""
    counts = fact.filter(F.col("i94addr").isNotNull()).groupBy(
        F.col("i94addr").alias("state_code")
    ).agg(_rows().alias("arrivals"))
    per_state = states.select("state_code", "state", "total_population").join(
        counts, "state_code", "left"
    )
    arrivals = F.coalesce(F.col("arrivals"), F.lit(0).cast("bigint"))
    pop = F.col("total_population")
    return per_state.select(
        "state_code", "state", arrivals.alias("arrivals"), "total_population",
        F.when(pop > 0, arrivals * 100000 / pop).alias("arrivals_per_100k"),
    )


def race_count_by_state(states: DataFrame) -> DataFrame:
    """Residents of each race in each state, one row per non-empty (state, race) cell."""
    stacked = states.select(
        "state_code", "state",
        F.explode(F.array(*[
            F.struct(F.lit(label).alias("race"), F.col(column).alias("population"))
            for label, column in RACES
        ])).alias("cell"),
    )
    return stacked.select("state_code", "state", "cell.race", "cell.population").filter(
        F.col("population").isNotNull()
    )


def race_share_by_state(states: DataFrame) -> DataFrame:
    """Share of each race among a state's residents counted by race."""
    cells = race_count_by_state(states)
    total = F.sum("population").over(Window.partitionBy("state_code"))
    return cells.select(
        "state_code", "race", "population",
        F.when(total != 0, F.col("population") / total).alias("share"),
    )


def enriched_arrivals(
    fact: DataFrame,
    weather: DataFrame,
    states: DataFrame,
    weather_rows: int | None = None,
    states_rows: int | None = None,
) -> DataFrame:
    """Each fact row with its residence country and climate, destination state and weekday.

    The weather and states dimensions are lookup-sized. They are broadcast when their row bounds
    (``weather_rows``, ``states_rows``, or a count of each dimension) are small, so the fact
    streams through both joins without a shuffle. The weekday comes from ``arrdate`` directly.
    Unmatched lookups give NULL and no fact row is dropped or repeated (dimension keys are
    unique).
    """
    w = weather.select(
        F.col("country_code").try_cast("int").alias("i94res"),
        F.col("country").alias("residence_country"),
        F.col("temperature").alias("residence_temperature"),
    )
    s = states.select(
        F.col("state_code").alias("i94addr"),
        F.col("state").alias("destination_state"),
        F.col("total_population").alias("destination_population"),
    )
    out = lookup_join(
        lookup_join(fact, w, "i94res", rows_at_most=weather_rows), s, "i94addr",
        rows_at_most=states_rows,
    )
    fact_cols = fact.columns
    return out.select(
        *fact_cols, "residence_country", "residence_temperature", "destination_state",
        "destination_population", F.dayofweek("arrdate").alias("arrival_dayofweek"),
    )


def ports_without_airport(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Ports of entry matching no airport's IATA code (exact), with their arrivals."""
    counts = fact.groupBy("i94port").agg(_rows().alias("arrivals"))
    codes = airports.select(F.col("iata_code").alias("i94port")).distinct()
    return counts.join(codes, "i94port", "left_anti")


def port_airport_match(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Ports of entry matching airports by IATA code: arrivals and matching airport rows."""
    counts = fact.groupBy("i94port").agg(_rows().alias("arrivals"))
    per_code = airports.groupBy(F.col("iata_code").alias("i94port")).agg(
        F.count(F.lit(1)).alias("airports")
    )
    return counts.join(per_code, "i94port", "inner").select("i94port", "arrivals", "airports")
