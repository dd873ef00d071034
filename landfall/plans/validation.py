"""Checks on the raw records and the fact: profiles, unknown codes and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.casts import whole_number
from landfall.functions.dates import mmddyyyy_date, sas_date, sas_date_text, yyyymmdd_date
from landfall.functions.names import align_name, recode
from landfall.operators.project import cast_columns
from landfall.schemas import (
    LOOKUP_NAME_ALIASES,
    SAS_DATE_COLUMNS,
    WEATHER_NAME_ALIASES,
    WHOLE_NUMBER_COLUMNS,
)


def arrival_numeric_casts(raw: DataFrame) -> DataFrame:
    """The ten numeric raw columns as whole numbers; day counts stay day counts.

    NaN, NULL and out-of-range values become NULL; every input row gives one output row.
    """
    cols = ["i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir",
            "i94visa"]
    numbers = raw.select(F.col("cicid").cast("bigint").alias("cicid"), *cols)
    return cast_columns(numbers, {c: "int" for c in cols})


def sas_day_decoding(raw: DataFrame) -> DataFrame:
    """Arrival and departure day counts as ISO date text, one row per input row."""
    return raw.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        sas_date_text("arrdate").alias("arrival_text"),
        sas_date_text("depdate").alias("departure_text"),
    )


def late_arrival_records(fact: DataFrame) -> DataFrame:
    """Records that arrived before the first day of the extract month they came in.

    One row per record id; ``days_early`` is 1 for the day before the month starts.
    """
    valid = F.col("i94mon").between(1, 12) & F.col("i94yr").between(1, 9999)
    first_day = F.when(valid, F.make_date("i94yr", "i94mon", F.lit(1)))
    late = fact.filter(F.col("arrdate") < first_day).select(
        "cicid", "i94yr", "i94mon", "arrdate",
        F.datediff(first_day, F.col("arrdate")).alias("days_early"),
    )
    return late.dropDuplicates(["cicid"])


def departure_before_arrival(fact: DataFrame) -> DataFrame:
    """Records whose departure is earlier than their arrival, one row per record id."""
    bad = fact.filter(F.col("depdate") < F.col("arrdate")).select(
        "cicid", "arrdate", "depdate", F.datediff("depdate", "arrdate").alias("days")
    )
    return bad.dropDuplicates(["cicid"])


def unknown_country_codes(fact: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Citizenship and residence codes that have no lookup row, with how often they occur.

    Both fields are counted in one pass: each row yields its two (field, code) pairs, which are
    counted and then anti-joined to the lookup's codes.
    """
    pairs = fact.select(
        F.explode(F.array(
            F.struct(F.lit("i94cit").alias("field"), F.col("i94cit").alias("code")),
            F.struct(F.lit("i94res").alias("field"), F.col("i94res").alias("code")),
        )).alias("p")
    ).select("p.field", "p.code").filter(F.col("code").isNotNull())
    counts = pairs.groupBy("field", "code").agg(F.count(F.lit(1)).alias("arrivals"))
    known = country_codes.select(F.col("Code").try_cast("int").alias("code"))
    return counts.join(known, "code", "left_anti").select("field", "code", "arrivals")


def unknown_state_codes(fact: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Destination codes (exact text) missing from the state lookup, with their arrivals."""
    counts = fact.filter(F.col("i94addr").isNotNull()).groupBy(
        F.col("i94addr").alias("code")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    known = state_codes.select(F.col("Code").alias("code"))
    return counts.join(known, "code", "left_anti")


def distinct_destination_codes(raw: DataFrame) -> DataFrame:
    """Distinct destination codes, compared exactly; NULL is one value."""
    return raw.select("i94addr").distinct()


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count and number of distinct non-NULL values.

    Values are compared exactly: text as text (case and spaces matter), numbers as numbers (NaN
    is one value, not NULL; ``0.0`` and ``-0.0`` are one value). Every row yields one (column,
    value) cell per column, with the value kept in a slot of its own type so no number is turned
    into text. The cells are made distinct with a partial aggregate in each task before the
    shuffle, and then counted per column. This avoids one distinct aggregate per column, which
    Spark would run by copying every row once per column.
    """
    cells = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        text = F.lit(None).cast("string")
        number = F.lit(None).cast("double")
        whole = F.lit(None).cast("bigint")
        if isinstance(field.dataType, T.StringType):
            text = c
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            number = c.cast("double")
        elif isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            whole = c.cast("bigint")
        else:
            text = c.cast("string")
        cells.append(F.struct(
            F.lit(field.name).alias("column_name"), text.alias("t"), number.alias("d"),
            whole.alias("w"),
        ))
    pairs = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    distinct = pairs.groupBy("column_name", "t", "d", "w").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("t").isNull() & F.col("d").isNull() & F.col("w").isNull()
    return distinct.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(F.when(~is_null, 1)).alias("distinct_values"),
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every named table, repeats included, as one small table."""
    return keyed_union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ])


def _checked_stays(raw: DataFrame, *keys) -> DataFrame:
    """Rows with a real admitted-until date and a departure, with the grouping ``keys``."""
    return raw.select(
        *keys,
        mmddyyyy_date("dtaddto").alias("admitted_until"),
        sas_date("depdate").alias("departure"),
    ).filter(F.col("admitted_until").isNotNull() & F.col("departure").isNotNull())


def _overstay_counts(rows: DataFrame, keys: list) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("departure") > F.col("admitted_until"), 1)).alias("overstays"),
    ).withColumn("overstay_share", F.col("overstays") / F.col("checked"))


def overstays_by_port(raw: DataFrame) -> DataFrame:
    """Per port of entry and visa class: travellers checked against their admitted-until date,
    how many departed after it, and that share (repeats count)."""
    rows = _checked_stays(raw, "i94port", "visatype")
    return _overstay_counts(rows, ["i94port", "visatype"])


def overstays_by_country(raw: DataFrame) -> DataFrame:
    """Per residence code: travellers checked against their admitted-until date, and overstays.

    A row is checked when ``dtaddto`` spells a real ``MMddyyyy`` date and a departure exists; it
    overstays when the departure is later than that date.
    """
    rows = _checked_stays(raw, whole_number("i94res").alias("country_code"))
    return _overstay_counts(rows, ["country_code"])


def country_name_matches(
    temperatures: DataFrame,
    country_codes: DataFrame,
    weather_aliases: Mapping[str, str] = WEATHER_NAME_ALIASES,
    lookup_aliases: Mapping[str, str] = LOOKUP_NAME_ALIASES,
) -> DataFrame:
    """Each temperature-side country spelling, its aligned name and how many codes it matches."""
    spellings = temperatures.select(F.col("Country").alias("country")).distinct().withColumn(
        "aligned", align_name("country", weather_aliases)
    )
    per_name = country_codes.groupBy(
        recode("I94CTRY", lookup_aliases).alias("aligned")
    ).agg(F.count(F.lit(1)).alias("matched_codes"))
    return spellings.join(per_name, "aligned", "left").select(
        "country", "aligned",
        F.coalesce(F.col("matched_codes"), F.lit(0).cast("bigint")).alias("matched_codes"),
    )


def airports_by_region_type(airport_codes: DataFrame) -> DataFrame:
    """Airfields per (country, type), NULL country as its own group, and how many have IATA."""
    return airport_codes.groupBy("iso_country", "type").agg(
        F.count(F.lit(1)).alias("airfields"), F.count("iata_code").alias("with_iata")
    )


def filing_lag_by_port(raw: DataFrame) -> DataFrame:
    """Per port of entry: records whose file date (``dtadfile``, ``yyyyMMdd``) and arrival day
    are both known, and the days from arrival to filing: exact median, mean and longest.

    A port that files late shows a high median; a negative lag means a file date before arrival.
    The exact median keeps one count per distinct lag in each task.
    """
    lags = raw.select(
        "i94port",
        F.datediff(yyyymmdd_date("dtadfile"), sas_date("arrdate")).alias("lag"),
    ).filter(F.col("lag").isNotNull())
    return lags.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("records"),
        F.median("lag").cast("double").alias("median_lag_days"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def dates_coverage_by_month(dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Per calendar month from the first to the last observed day: its days, the days with
    arrivals, the days with departures, and the days with neither.

    The calendar is generated per month with ``sequence`` from the observed span, and the
    observed days come from the fact reduced to distinct days first, so the join is between two
    tables of at most one row per day.
    """
    span = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    months = span.select(
        F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    days = months.select(
        "month_start",
        F.explode(F.sequence("month_start", F.last_day("month_start"))).alias("day"),
    )
    arrivals = fact.select(F.col("arrdate").alias("day")).filter(F.col("day").isNotNull())
    departures = fact.select(F.col("depdate").alias("day")).filter(F.col("day").isNotNull())
    seen = (
        arrivals.distinct().withColumn("arr", F.lit(1))
        .join(departures.distinct().withColumn("dep", F.lit(1)), "day", "full")
    )
    per_day = days.join(seen, "day", "left")
    return per_day.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("arr").alias("arrival_days"),
        F.count("dep").alias("departure_days"),
        F.count(F.when(F.col("arr").isNull() & F.col("dep").isNull(), 1)).alias("idle_days"),
    ).select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        "days", "arrival_days", "departure_days", "idle_days",
    )


def keyed_union(parts: Sequence[DataFrame]) -> DataFrame:
    """Union of same-shaped tables by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: (rule, table, column, dimension and its key for a link) checked by ``key_check``.
KEY_RULES = (
    ("key", "arrivals", "cicid", None), ("key", "dates", "date", None),
    ("key", "weather", "country_code", None), ("key", "states", "state_code", None),
    ("key", "airports", "ident", None),
    ("link", "arrivals", "i94res", ("weather", "country_code")),
    ("link", "arrivals", "i94cit", ("weather", "country_code")),
    ("link", "arrivals", "i94addr", ("states", "state_code")),
    ("link", "arrivals", "arrdate", ("dates", "date")), ("link", "arrivals", "depdate", ("dates", "date")),
)


def key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Whether the warehouse tables keep their keys and arrivals point to rows of the dimensions.

    One row per rule, ten in all. A key is violated by each NULL and each repeat beyond the first, a
    link by each row whose value has no dimension row. Every column is reduced to its distinct values
    with counts before anything is joined, so a value in a third of all rows is one row by then.
    """
    results = []
    for rule, table, column, target in KEY_RULES:
        values = tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        if target is None:
            violated = F.col("n") - F.when(F.col("value").isNull(), 0).otherwise(1)
        else:
            dimension, key = target
            known = tables[dimension].select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
            values = values.filter("value is not null").join(known, "value", "left")
            violated = F.when(F.col("known").isNull(), F.col("n")).otherwise(0)
        results.append(values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("checked"), F.coalesce(F.sum(violated), F.lit(0)).alias("violations")
        ).select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 "checked", "violations", (F.col("violations") == 0).alias("passed")))
    return keyed_union(results)


def conversion_report(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Per converted raw column, the values that the typed fact can't hold, and their records set aside.

    ``filled`` counts values that are not NULL; of these ``not_a_number``, ``out_of_range`` (infinite,
    beyond 32 bits, or days outside the years 1 to 9999) and ``truncated`` (with a fraction). Records
    with any such value are written to ``quarantine_path`` unchanged, once per row. The counts are
    observed on that write, so the rows are read a single time.
    """
    columns = (*WHOLE_NUMBER_COLUMNS, *SAS_DATE_COLUMNS)
    measures = ("filled", "not_a_number", "out_of_range", "truncated")
    tests, counts = [], []
    for name in columns:
        value = F.col(name)
        held = sas_date(name) if name in SAS_DATE_COLUMNS else whole_number(name)
        nan = F.isnan(value)
        outside = ~nan & held.isNull()
        cut = ~nan & ~outside & (value != F.floor(value))
        flags = (value.isNotNull(), *(value.isNotNull() & t for t in (nan, outside, cut)))
        tests += flags[1:]
        counts += [F.count_if(flag).alias(f"{name}_{m}") for flag, m in zip(flags, measures)]
    seen = Observation("conversions")
    raw.observe(seen, *counts).filter(reduce(lambda a, b: a | b, tests)).write.mode("overwrite").parquet(quarantine_path)
    rows = [(name, *(seen.get[f"{name}_{m}"] for m in measures)) for name in columns]
    return raw.sparkSession.createDataFrame(
        rows, "column_name string, filled bigint, not_a_number bigint, out_of_range bigint, truncated bigint"
    )


def country_alias_candidates(
    temperatures: DataFrame, country_codes: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Lookup codes whose names share words with a temperature country that matches none exactly.

    No alias is applied. Words are the distinct runs of letters and digits of the upper-cased name; the
    score is the number of common words over the words of the name with fewer. Names meet through
    their words, so only names with a word in common are ever compared. All candidates from
    ``min_score`` on are kept.
    """
    def words(name: str) -> Column:
        found = F.regexp_extract_all(F.upper(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
        return F.array_distinct(found)

    names = temperatures.select(F.upper("Country").alias("country")).distinct()
    unmatched = names.join(country_codes, F.col("country") == F.col("I94CTRY"), "left_anti")
    left = unmatched.select("country", F.size(words("country")).alias("n"), F.explode(words("country")).alias("word"))
    right = country_codes.select(
        F.col("Code").cast("bigint").alias("country_code"), F.col("I94CTRY").alias("lookup_name"),
        F.size(words("I94CTRY")).alias("m"), F.explode(words("I94CTRY")).alias("word"),
    )
    common = left.join(right, "word").groupBy("country", "country_code", "lookup_name", "n", "m").count()
    score = F.col("count") / F.least("n", "m")
    return common.select("country", "country_code", "lookup_name", score.alias("score")).filter(F.col("score") >= min_score)
