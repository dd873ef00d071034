"""Runnable jobs: each takes a session and the folder of landed raw tables.

A job reads the raw tables it needs, builds the fact and dimensions in the same plan (Spark
prunes columns and fuses the projections into the scans), runs one query or build, and returns
the result as a DataFrame. Jobs whose purpose includes writing a table write it under the
session's shared checkpoint folder and return the table as read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import recode
from landfall.operators import aggregates, filters, project
from landfall.plans import (
    analytics,
    climate,
    dimensions,
    history,
    models,
    publishing,
    sketches,
    validation,
    warehouse,
)
from landfall.plans.fact import (
    build_fact,
    fact_columns,
    read_staged_fact,
    reload_month,
    stage_deduplicated,
    stage_fact,
    upsert_into,
)
from landfall.schemas import BACKFILL_TABLE, FACT_COLUMNS, FACT_SCHEMA, LOOKUP_NAME_ALIASES, RACE_COLUMNS, RACES, RAW_TABLES
from landfall.session import scratch_path
from landfall.sinks.parquet import write_parquet, write_partitioned
from landfall.sources.tables import read_table, table_path
from landfall.streaming import arrivals


_log = logging.getLogger(__name__)


# --- shared inputs -----------------------------------------------------------------------------


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact built from the raw records, as a lazy plan."""
    return build_fact(read_table(spark, root, "arrival_records"))


def landed_arrivals(spark: SparkSession, root: str) -> list[DataFrame]:
    """The raw arrival records of all landed years: the backfill, then the current extracts."""
    return [read_table(spark, root, name) for name in (BACKFILL_TABLE, "arrival_records")]


def latest_arrivals(spark: SparkSession, root: str, columns: tuple[str, ...] = FACT_COLUMNS) -> DataFrame:
    """Fact rows of all landed years, each record id in its latest version only."""
    return history.latest_versions([build_fact(t) for t in landed_arrivals(spark, root)], columns)


def weather(spark: SparkSession, root: str) -> DataFrame:
    """The weather dimension built from city temperatures and the country lookup."""
    return dimensions.weather_dimension(
        read_table(spark, root, "city_temperatures"), read_table(spark, root, "country_codes")
    )


def states(spark: SparkSession, root: str) -> DataFrame:
    """The states dimension built from city demographics."""
    return dimensions.states_dimension(read_table(spark, root, "city_demographics"))


def airports(spark: SparkSession, root: str) -> DataFrame:
    """The airports dimension built from the airport codes."""
    return dimensions.airports_dimension(read_table(spark, root, "airport_codes"))


def _written(spark: SparkSession, df: DataFrame, label: str, target: str | None = None) -> DataFrame:
    """Write to ``target``, replacing what an earlier run left there, or to a new folder."""
    path = target or scratch_path(spark, label)
    write_parquet(df, path)
    return spark.read.parquet(path)


# --- table builds ------------------------------------------------------------------------------


def arrivals_fact_build(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Build the fact, stage it partitioned by extract year and month, and read it back."""
    path = target or scratch_path(spark, "arrivals")
    stage_fact(fact(spark, root), path)
    return read_staged_fact(spark, path)


def arrivals_history_build(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Build one fact over all landed years with the latest version of each record, stage it
    partitioned by extract year and month, and read it back."""
    path = target or scratch_path(spark, "arrivals_history")
    stage_fact(latest_arrivals(spark, root), path)
    return read_staged_fact(spark, path)


def dates_dimension_build(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Build the calendar dimension from the fact and write it as Parquet."""
    return _written(spark, dimensions.dates_dimension(fact(spark, root)), "dates", target)


def weather_dimension_build(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Build the weather dimension and write it as Parquet."""
    return _written(spark, weather(spark, root), "weather", target)


def states_dimension_build(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Build the states dimension and write it as Parquet."""
    return _written(spark, states(spark, root), "states", target)


def airports_dimension_build(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Build the airports dimension and write it as Parquet."""
    return _written(spark, airports(spark, root), "airports", target)


# --- analytic queries --------------------------------------------------------------------------


def busiest_port_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Busiest port of entry in each extract month, ties kept."""
    return analytics.busiest_port_by_month(fact(spark, root))


def open_departures_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals without a recorded departure, per extract month."""
    return analytics.open_departures_by_month(fact(spark, root))


def arrivals_by_mode_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per extract month and transport mode."""
    return analytics.arrivals_by_mode_month(fact(spark, root))


def gender_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Gender counts and female share per residence country."""
    return analytics.gender_share_by_country(fact(spark, root))


def age_bands_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and age band."""
    return analytics.age_bands_by_port(fact(spark, root))


def daily_port_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrivals per port with the month-to-date total."""
    return analytics.daily_port_running_total(fact(spark, root))


def airline_share_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Leading airline of each port and its share."""
    return analytics.airline_share_by_port(fact(spark, root))


def arrivals_rollup_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrival counts rolled up from port to month, year and overall."""
    return analytics.arrivals_rollup_port_month(fact(spark, root))


def arrivals_cube_visa_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrival counts for all visa and mode combinations and subtotals."""
    return analytics.arrivals_cube_visa_mode(fact(spark, root))


def port_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per port and the change from the previous month."""
    return analytics.port_month_over_month(fact(spark, root))


def visa_mix_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Share of each visa class per port."""
    return analytics.visa_mix_by_port(fact(spark, root))


def top_residences_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Top five residence countries per port, ties kept."""
    return analytics.top_residences_by_port(fact(spark, root))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Stay length statistics per visa class."""
    return analytics.stay_length_by_visa(fact(spark, root))


def port_peak_times(spark: SparkSession, root: str) -> DataFrame:
    """Busiest weekday of each port."""
    return analytics.port_peak_times(fact(spark, root))


def median_age_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Exact median traveller age per residence country."""
    return analytics.median_age_by_country(fact(spark, root), weather(spark, root))


def arrivals_by_climate(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per climate band of the residence country."""
    return analytics.arrivals_by_climate(fact(spark, root), weather(spark, root))


def climate_arrivals_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of residence countries' temperature with their arrivals."""
    return analytics.climate_arrivals_correlation(fact(spark, root), weather(spark, root))


def monthly_arrivals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per calendar month of arrival and residence country."""
    return analytics.monthly_arrivals_by_country(fact(spark, root), weather(spark, root))


def citizenship_residence_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals whose citizenship differs from residence, per country pair."""
    return analytics.citizenship_residence_pairs(
        fact(spark, root), read_table(spark, root, "country_codes")
    )


def arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state beside its residents."""
    return analytics.arrivals_by_state(fact(spark, root), states(spark, root))


def arrivals_per_capita_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per 100,000 residents of each state."""
    return analytics.arrivals_per_capita_by_state(fact(spark, root), states(spark, root))


def race_count_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Residents per state and race."""
    return analytics.race_count_by_state(states(spark, root))


def race_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each race among a state's residents."""
    return analytics.race_share_by_state(states(spark, root))


def enriched_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised fact rows, written partitioned by extract month and read back."""
    path = scratch_path(spark, "enriched_arrivals")
    # The weather dimension has one row per country lookup row, and the states dimension at
    # most one per demographics row, so counting those two inputs bounds both dimensions.
    df = analytics.enriched_arrivals(
        fact(spark, root), weather(spark, root), states(spark, root),
        weather_rows=read_table(spark, root, "country_codes").count(),
        states_rows=read_table(spark, root, "city_demographics").count(),
    )
    write_partitioned(df, path, ("i94yr", "i94mon"))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def ports_without_airport(spark: SparkSession, root: str) -> DataFrame:
    """Ports of entry that match no US airport."""
    return analytics.ports_without_airport(fact(spark, root), airports(spark, root))


def port_airport_match(spark: SparkSession, root: str) -> DataFrame:
    """Ports of entry that match US airports."""
    return analytics.port_airport_match(fact(spark, root), airports(spark, root))


# --- fact maintenance --------------------------------------------------------------------------


def staged_fact_read(spark: SparkSession, root: str) -> DataFrame:
    """Stage the fact and read it back whole, in the fact's column order."""
    path = scratch_path(spark, "arrivals")
    stage_fact(fact(spark, root), path)
    return read_staged_fact(spark, path)


def arrivals_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per record id, staged; the number of removed repeats is logged and written
    as a one-row report table beside the staged folder (``<folder>-report``)."""
    path = scratch_path(spark, "arrivals_dedup")
    report = stage_deduplicated(fact(spark, root), path)
    _log.info("arrivals_dedup removed %d repeated rows", report.removed)
    spark.createDataFrame(
        [(report.rows_in, report.rows_out, report.removed)],
        "rows_in bigint, rows_out bigint, removed bigint",
    ).write.mode("overwrite").parquet(f"{path}-report")
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def arrivals_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge extract months 1-6 into an empty fact table, then all twelve months, by record id."""
    built = fact(spark, root)
    base = scratch_path(spark, "arrivals_merge")
    first = upsert_into(spark, None, built.filter(F.col("i94mon").between(1, 6)), f"{base}/v1")
    second = upsert_into(spark, first, built, f"{base}/v2")
    return spark.read.schema(FACT_SCHEMA).parquet(second)


def arrivals_month_reload(spark: SparkSession, root: str, year: int = 2016, month: int = 7) -> DataFrame:
    """Stage the fact, rebuild one extract month in place, and read the whole fact back."""
    path = scratch_path(spark, "arrivals")
    raw = read_table(spark, root, "arrival_records")
    stage_fact(build_fact(raw), path)
    reload_month(spark, raw, path, year, month)
    return read_staged_fact(spark, path)


# --- validation --------------------------------------------------------------------------------


def arrival_numeric_casts(spark: SparkSession, root: str) -> DataFrame:
    """The ten numeric raw columns as whole numbers."""
    return validation.arrival_numeric_casts(read_table(spark, root, "arrival_records"))


def sas_day_decoding(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and departure day counts as ISO date text."""
    return validation.sas_day_decoding(read_table(spark, root, "arrival_records"))


def late_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    """Records arriving before their extract month, written to a validation table."""
    return _written(spark, validation.late_arrival_records(fact(spark, root)), "late_arrivals")


def departure_before_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Records departing before they arrived, written to a quarantine table."""
    return _written(
        spark, validation.departure_before_arrival(fact(spark, root)), "departure_before_arrival"
    )


def unknown_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country codes on arrival records missing from the country lookup."""
    return validation.unknown_country_codes(
        fact(spark, root), read_table(spark, root, "country_codes")
    )


def unknown_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Destination codes on arrival records missing from the state lookup."""
    return validation.unknown_state_codes(fact(spark, root), read_table(spark, root, "state_codes"))


def distinct_destination_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct destination codes on arrival records."""
    return validation.distinct_destination_codes(read_table(spark, root, "arrival_records"))


def arrival_record_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and distinct counts of every raw arrival column."""
    return validation.column_profile(read_table(spark, root, "arrival_records"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw input table."""
    return validation.table_row_counts({n: read_table(spark, root, n) for n in RAW_TABLES})


def overstays_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Departures after the admitted-until date, per residence country."""
    return validation.overstays_by_country(read_table(spark, root, "arrival_records"))


def overstays_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Departures after the admitted-until date, per port of entry and visa class."""
    return validation.overstays_by_port(read_table(spark, root, "arrival_records"))


def filing_lag_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Days from arrival to the record's file date, per port of entry."""
    return validation.filing_lag_by_port(read_table(spark, root, "arrival_records"))


def dates_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month of the observed span: days with arrivals, departures or neither."""
    built = fact(spark, root)
    return validation.dates_coverage_by_month(dimensions.dates_dimension(built), built)


def country_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Temperature-side country spellings and how many lookup codes each matches."""
    return validation.country_name_matches(
        read_table(spark, root, "city_temperatures"), read_table(spark, root, "country_codes")
    )


def airports_by_region_type(spark: SparkSession, root: str) -> DataFrame:
    """Airfields per country and type."""
    return validation.airports_by_region_type(read_table(spark, root, "airport_codes"))


# --- climate -----------------------------------------------------------------------------------


def country_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean temperature per country and its yearly change."""
    return climate.country_temperature_trend(read_table(spark, root, "city_temperatures"))


def warmest_month_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Warmest calendar month of each country."""
    return climate.warmest_month_by_country(read_table(spark, root, "city_temperatures"))


def country_warming_slope(spark: SparkSession, root: str) -> DataFrame:
    """Warming trend per country in degrees per decade."""
    return climate.country_warming_slope(read_table(spark, root, "city_temperatures"))


def temperature_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Monthly city temperatures with gaps filled by interpolation."""
    return climate.temperature_gap_fill(read_table(spark, root, "city_temperatures"))


def city_climate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Five climate clusters of cities by monthly normals."""
    return climate.city_climate_clusters(read_table(spark, root, "city_temperatures"))


# --- warehouse ---------------------------------------------------------------------------------


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> warehouse.Warehouse:
    """A fresh warehouse (staging folder, database and its folder) under the shared folder."""
    base = scratch_path(spark, label)
    suffix = base.rsplit("-", 1)[-1]
    return warehouse.Warehouse(f"{base}/staging", f"landfall_{suffix}", f"{base}/tables")


def warehouse_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run into a new warehouse; returns the quality report."""
    return warehouse.daily_run(spark, root, new_warehouse(spark))


def warehouse_tables_create(spark: SparkSession, root: str) -> DataFrame:
    """Stage the five tables, create the warehouse tables, and list their columns with the
    staged rows each will receive."""
    wh = new_warehouse(spark)
    warehouse.daily_run(spark, root, wh, until="create")
    return warehouse.describe_tables(spark, wh)


def warehouse_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Load the five tables, then report every table's row count and pass flag."""
    wh = new_warehouse(spark)
    warehouse.daily_run(spark, root, wh, until="load_dates")
    return warehouse.quality_gate(spark, wh)


def warehouse_table_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged fact into the arrivals table twice, the second time from a copy with
    the columns in reverse order; returns the table's rows after the second load."""
    wh = new_warehouse(spark)
    staged = wh.staged("arrivals")
    stage_fact(fact(spark, root), staged)
    warehouse.create_tables(spark, wh, ["arrivals"])
    warehouse.load_full_refresh(spark, wh, "arrivals")
    reversed_copy = read_staged_fact(spark, staged)
    reversed_copy = reversed_copy.select(*reversed(reversed_copy.columns))
    wh2 = warehouse.Warehouse(f"{wh.staging_root}-reversed", wh.database, wh.location)
    write_parquet(reversed_copy, wh2.staged("arrivals"))
    warehouse.load_full_refresh(spark, wh2, "arrivals")
    return warehouse.warehouse_rows(spark, wh, "arrivals")


def warehouse_restart_after_stop(
    spark: SparkSession, root: str, stopped_after: str = "load_states"
) -> DataFrame:
    """Stop a daily run after one step, start it again, and return the restarted run's report."""
    wh = new_warehouse(spark)
    warehouse.daily_run(spark, root, wh, until=stopped_after)
    return warehouse.daily_run(spark, root, wh)


# --- streaming ---------------------------------------------------------------------------------
#
# ``base`` holds the progress and the output; a later call with the same folder resumes there.


def _landed_records(root: str) -> str:
    """The landed records as a stream source, be the table one file or a folder of part files.

    A stream takes a single file only by a pattern, hence the brackets around the last letter.
    """
    path = table_path(root, "arrival_records")
    return f"{path[:-1]}[{path[-1]}]"


def streaming_port_daily_counts(
    spark: SparkSession, root: str, base: str | None = None
) -> DataFrame:
    """Stream the arrival records through the running port and day counts; return the counts."""
    base = base or scratch_path(spark, "port_daily_counts")
    arrivals.stream_port_daily_counts(
        spark, _landed_records(root), f"{base}/checkpoint", f"{base}/counts"
    )
    return spark.read.parquet(f"{base}/counts").select("i94port", "arrival_date", "arrivals")


def streaming_arrivals_dedup(
    spark: SparkSession, root: str, base: str | None = None
) -> DataFrame:
    """Stream the arrival records into a fact folder, each record id once; return the folder."""
    base = base or scratch_path(spark, "arrivals_dedup_stream")
    arrivals.stream_dedup_into_fact(
        spark, _landed_records(root), f"{base}/checkpoint", f"{base}/fact"
    )
    return spark.read.schema(FACT_SCHEMA).parquet(f"{base}/fact").select(*FACT_SCHEMA.names)


def streaming_fact_sink(
    spark: SparkSession, root: str, base: str | None = None
) -> DataFrame:
    """Stream the arrival records into the partitioned fact folder; return it read back."""
    base = base or scratch_path(spark, "fact_stream")
    arrivals.stream_fact_sink(
        spark, _landed_records(root), f"{base}/checkpoint", f"{base}/fact"
    )
    return read_staged_fact(spark, f"{base}/fact")


# --- several landed years ----------------------------------------------------------------------


def travellers_present_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Travellers in the country at the end of each day, per destination state."""
    rows = latest_arrivals(spark, root, ("cicid", "i94addr", "arrdate", "depdate"))
    return history.travellers_present_by_state(rows)


def stay_survival_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """How long travellers of each visa class stay, those still here included."""
    rows = latest_arrivals(spark, root, ("cicid", "visatype", "arrdate", "depdate"))
    return history.stay_survival_by_visa(rows)


def visa_class_trend(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per visa class and extract month, compared with the year before."""
    earlier, current = (build_fact(t) for t in landed_arrivals(spark, root))
    return history.visa_class_trend(earlier.union(current))


def arrivals_anonymised_release(spark: SparkSession, root: str) -> DataFrame:
    """Traveller counts by traits that at least ten records share, in as much detail as that allows."""
    records = fact(spark, root).select("cicid", "i94yr", "i94mon", "i94res", "i94addr", "gender", "i94bir")
    return publishing.anonymised_release(records.dropDuplicates(["cicid"]))


def arrival_counts_completed(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per month so far, and their likely number once late records are in."""
    return publishing.completed_counts(*(build_fact(t) for t in landed_arrivals(spark, root)))


def overdue_departures(spark: SparkSession, root: str) -> DataFrame:
    """Travellers without a departure whose admitted-until date has passed."""
    return history.overdue_departures(
        history.latest_versions(landed_arrivals(spark, root), history.OVERDUE_COLUMNS)
    )


def fact_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the fact between the backfill and the current extracts."""
    earlier, current = (build_fact(t) for t in landed_arrivals(spark, root))
    return history.change_feed(earlier, current)


# --- names, keys and conversions ---------------------------------------------------------------


def home_season_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Whether travellers leave home in the warm or the cold season, per residence country."""
    return climate.home_season_correlation(
        fact(spark, root), read_table(spark, root, "city_temperatures"), read_table(spark, root, "country_codes")
    )


def country_alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Lookup codes for temperature countries whose names match none exactly."""
    return validation.country_alias_candidates(
        read_table(spark, root, "city_temperatures"), read_table(spark, root, "country_codes")
    )


def weather_by_country_code(spark: SparkSession, root: str) -> DataFrame:
    """Per country code, the weather's name for it or else the lookup's, and its temperature."""
    return dimensions.weather_by_code(
        read_table(spark, root, "city_temperatures"), read_table(spark, root, "country_codes")
    )


def warehouse_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the five warehouse tables keep their keys and links."""
    built = fact(spark, root)
    return validation.key_check({
        "arrivals": built, "dates": dimensions.dates_dimension(built), "weather": weather(spark, root),
        "states": states(spark, root), "airports": airports(spark, root),
    })


def fact_conversion_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Raw values of all landed years that the fact can't hold; their records are set aside."""
    earlier, current = landed_arrivals(spark, root)
    path = quarantine or scratch_path(spark, "conversion_quarantine")
    return validation.conversion_report(earlier.unionByName(current), path)


# --- approximate summaries and sampling --------------------------------------------------------


def approx_distinct_admissions_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct admission numbers per residence country."""
    return sketches.approx_distinct_admissions_by_country(read_table(spark, root, "arrival_records"))


def approx_age_quantiles_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile age per port."""
    return sketches.approx_age_quantiles_by_port(fact(spark, root))


def approx_top_ports(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest ports of entry."""
    return sketches.approx_top_ports(fact(spark, root))


def arrivals_stratified_sample(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A repeatable sample of fact rows drawn within each port of entry.

    Rows are identified by their file's path within the table and their position in it, so copies
    of a record are drawn independently and the draw does not depend on how the files are split
    into tasks.
    """
    raw = read_table(spark, root, "arrival_records")
    rows = raw.select(
        *fact_columns(),
        F.regexp_replace("_metadata.file_path", "^.*?/arrival_records", "").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    kept = sketches.stratified_sample(rows, "i94port", fraction, seed, ["_file", "_row"])
    return kept.drop("_file", "_row")


# --- models ------------------------------------------------------------------------------------


def overstay_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the overstay model on departed travellers and score every open arrival."""
    rows = models.overstay_rows(read_table(spark, root, "arrival_records")).checkpoint()
    model, _ = models.train_overstay_model(rows, scratch_path(spark, "overstay_model"))
    return models.score_open_arrivals(model, rows)


def port_arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's arrivals per port of entry from the monthly history."""
    return models.port_arrival_forecast(fact(spark, root))


# --- building blocks of the builds, over the landed tables -------------------------------------

# Raw arrival columns the fact does not carry.
UNUSED_ARRIVAL_COLUMNS = ("count", "visapost", "occup", "matflag", "biryear", "insnum")


def arrival_records_for_fact(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records without the six columns the fact never uses."""
    return project.drop_columns(read_table(spark, root, "arrival_records"), UNUSED_ARRIVAL_COLUMNS)


def airport_code_columns(spark: SparkSession, root: str) -> DataFrame:
    """The five airport columns the airports dimension keeps, for every airfield."""
    return project.select_columns(
        read_table(spark, root, "airport_codes"), ["ident", "type", "name", "iso_country", "iata_code"]
    )


def temperatures_snake_case(spark: SparkSession, root: str) -> DataFrame:
    """City temperatures with SQL-safe lower snake-case column names."""
    return project.rename_columns(read_table(spark, root, "city_temperatures"), {
        "AverageTemperature": "average_temperature",
        "AverageTemperatureUncertainty": "average_temperature_uncertainty",
        "City": "city", "Country": "country", "Latitude": "latitude", "Longitude": "longitude",
    })


def temperatures_of_year(spark: SparkSession, root: str, year: int = 2013) -> DataFrame:
    """City temperature rows of one year, by the prefix of their ``dt`` text."""
    return filters.filter_year(read_table(spark, root, "city_temperatures"), "dt", year)


def weather_by_country_name(spark: SparkSession, root: str) -> DataFrame:
    """Per aligned country name: 2013 mean temperature and one coordinate pair."""
    return dimensions.weather_names(read_table(spark, root, "city_temperatures"))


def lookup_names_aliased(spark: SparkSession, root: str) -> DataFrame:
    """Country lookup rows with the aliased name the weather match uses."""
    lookup = read_table(spark, root, "country_codes")
    return lookup.select(
        F.col("Code").alias("code"), F.col("I94CTRY").alias("name"),
        recode("I94CTRY", LOOKUP_NAME_ALIASES).alias("aliased_name"),
    )


def state_totals_from_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per state code, summed over raw export rows: smallest name, mean of the median ages and
    population sums. A city counts once per race row here; the states dimension counts it once."""
    return aggregates.grouped_summary(read_table(spark, root, "city_demographics"), "state_code", {
        "state": ("first", "state_name"),
        "median_age": ("avg", "median_age"),
        "male_population": ("sum", "male_population"),
        "female_population": ("sum", "female_population"),
        "total_population": ("sum", "total_population"),
    })


def race_counts_by_state_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per state code, one column per race label holding the summed resident count."""
    return aggregates.pivot_sum(
        read_table(spark, root, "city_demographics"), "state_code", "race", "race_count",
        values=[label for label, _ in RACES], names={label: column for label, column in RACES},
    )


def state_totals_joined_to_race_counts(spark: SparkSession, root: str) -> DataFrame:
    """City-level state totals joined (inner, on the state code) to the per-race pivot.

    The same table as the states dimension, assembled from two aggregates and a join; a state
    without any race row would drop out.
    """
    demographics = read_table(spark, root, "city_demographics")
    totals = dimensions.states_dimension(demographics).drop(*RACE_COLUMNS)
    races = aggregates.pivot_sum(
        demographics, "state_code", "race", "race_count",
        values=[label for label, _ in RACES], names={label: column for label, column in RACES},
    )
    return totals.join(races, "state_code", "inner").select(
        *totals.columns, *[F.col(c).cast("bigint").alias(c) for c in RACE_COLUMNS]
    )


def arrival_and_departure_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct arrival days followed by distinct departure days, kept as two lists: a day in
    both appears twice and a missing departure day appears as NULL."""
    built = fact(spark, root)
    return aggregates.union_all(
        aggregates.distinct_values(built, "arrdate").withColumnRenamed("arrdate", "date"),
        aggregates.distinct_values(built, "depdate"),
    )
