"""Dimension builds: dates, weather, states and airports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import date_parts
from landfall.functions.names import align_name, recode
from landfall.operators.aggregates import avg_with_first_pair, conditional_sum
from landfall.operators.filters import filter_present_equals, filter_year
from landfall.schemas import LOOKUP_NAME_ALIASES, RACES, WEATHER_NAME_ALIASES


def dates_dimension(fact: DataFrame) -> DataFrame:
    """One row per distinct non-NULL arrival or departure day, with its calendar attributes.

    A day that is both an arrival and a departure day appears once. Gaps are not filled. The
    distinct runs as a partial aggregate per task first, so the shuffle carries at most one row
    per day and task, however large the fact is.
    """
    days = (
        fact.select(F.explode(F.array("arrdate", "depdate")).alias("date"))
        .filter(F.col("date").isNotNull())
        .distinct()
    )
    return days.select("date", *[c.alias(n) for n, c in date_parts("date").items()])


def weather_names(
    temperatures: DataFrame,
    year: int = 2013,
    aliases: Mapping[str, str] = WEATHER_NAME_ALIASES,
) -> DataFrame:
    """Per aligned country name: mean temperature of ``year`` and one coordinate pair.

    The year filter is a prefix test on the ``dt`` text, pushed down to the scan. The name is
    aligned before aggregating, so two spellings of one country form one group. The mean skips
    NULL readings; every other row counts, repeats included. The pair is the smallest
    (Latitude, Longitude) text pair of the group.
    """
    rows = filter_year(temperatures, "dt", year).select(
        align_name("Country", aliases).alias("country"), "AverageTemperature", "Latitude",
        "Longitude",
    )
    return avg_with_first_pair(
        rows, "country", "AverageTemperature", ("Latitude", "Longitude"),
        names=("temperature", "latitude", "longitude"),
    )


def weather_dimension(
    temperatures: DataFrame,
    country_codes: DataFrame,
    year: int = 2013,
    weather_aliases: Mapping[str, str] = WEATHER_NAME_ALIASES,
    lookup_aliases: Mapping[str, str] = LOOKUP_NAME_ALIASES,
) -> DataFrame:
    """One row per country code: aliased lookup name and the weather of the equal name.

    Codes without a matching name keep NULL temperature and coordinates, and codes sharing a
    name get the same values. The weather side is aggregated first, down to one row per name,
    so the join is between two lookup-sized tables.
    """
    lookup = country_codes.select(
        F.col("Code").cast("bigint").alias("country_code"),
        recode("I94CTRY", lookup_aliases).alias("country"),
    )
    weather = weather_names(temperatures, year, weather_aliases)
    return lookup.join(weather, "country", "left").select(
        "country_code", "country", "temperature", "latitude", "longitude"
    )


def weather_by_code(temperatures: DataFrame, country_codes: DataFrame, year: int = 2013) -> DataFrame:
    """Per country code: the name its weather is filed under, or else its lookup name unchanged, and
    the mean temperature of ``year``."""
    weather = weather_names(temperatures, year).select(F.col("country").alias("weather_name"), "temperature")
    lookup = country_codes.select(
        F.col("Code").cast("bigint").alias("country_code"), "I94CTRY", recode("I94CTRY", LOOKUP_NAME_ALIASES).alias("weather_name_sought"),
    )
    return lookup.join(weather, F.col("weather_name_sought") == F.col("weather_name"), "left").select(
        "country_code", F.coalesce("weather_name", "I94CTRY").alias("country"), "temperature"
    )


def states_dimension(demographics: DataFrame, by_city: bool = True) -> DataFrame:
    """Roll city demographics up to one row per state code.

    The export repeats a city's population and age columns on each of its race rows, so with
    ``by_city`` (the default) each city (state code, city name) is first reduced to one row;
    summing raw rows would count a city once per race. ``by_city=False`` sums raw rows. The state
    name is the smallest name of the code; ``median_age`` is the mean of the cities' medians.
    Race counts are summed per exact race label; a race no city of the state lists stays NULL.
    """
    race_sums = [
        conditional_sum(F.col("race_count"), F.col("race") == F.lit(label)) for label, _ in RACES
    ]
    city_attrs = ["median_age", "male_population", "female_population", "total_population"]
    if by_city:
        units = demographics.groupBy("state_code", "city_name").agg(
            F.min("state_name").alias("state_name"),
            *[F.max(c).alias(c) for c in city_attrs],
            *[s.alias(column) for s, (_, column) in zip(race_sums, RACES)],
        )
        race_totals = [F.sum(column) for _, column in RACES]
    else:
        units = demographics
        race_totals = race_sums
    return units.groupBy("state_code").agg(
        F.min("state_name").alias("state"),
        F.avg("median_age").alias("median_age"),
        F.sum("male_population").cast("bigint").alias("male_population"),
        F.sum("female_population").cast("bigint").alias("female_population"),
        F.sum("total_population").cast("bigint").alias("total_population"),
        *[total.cast("bigint").alias(column) for total, (_, column) in zip(race_totals, RACES)],
    )


def airports_dimension(airport_codes: DataFrame, country: str = "US") -> DataFrame:
    """Airfields of one country (exact code) that carry an IATA code; five columns.

    No filter on type and no deduplication: an IATA code may appear on several rows.
    """
    return filter_present_equals(airport_codes, "iata_code", "iso_country", country).select(
        "ident", "type", "name", "iso_country", "iata_code"
    )
