"""Table schemas shared by the builders, the warehouse DDL and the tests.

Each warehouse table has one ``StructType``, a key and (for the fact) partition columns. The
default name aliases and the race labels live here too, so that a caller can override them in
one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw input tables, as landed.
RAW_TABLES = (
    "arrival_records",
    "city_temperatures",
    "city_demographics",
    "airport_codes",
    "country_codes",
    "state_codes",
)

# Arrival records of earlier years, landed once as a backfill; same columns as the daily extracts.
BACKFILL_TABLE = "earlier_arrival_records"

# --- arrivals fact -------------------------------------------------------------------------

# Raw numeric columns turned into whole numbers (day counts are turned into dates instead).
WHOLE_NUMBER_COLUMNS = ("i94yr", "i94mon", "i94cit", "i94res", "i94visa", "i94mode", "i94bir")
SAS_DATE_COLUMNS = ("arrdate", "depdate")

FACT_SCHEMA = T.StructType(
    [
        T.StructField("cicid", T.LongType()),
        T.StructField("i94yr", T.IntegerType()),
        T.StructField("i94mon", T.IntegerType()),
        T.StructField("i94cit", T.IntegerType()),
        T.StructField("i94res", T.IntegerType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("i94visa", T.IntegerType()),
        T.StructField("i94mode", T.IntegerType()),
        T.StructField("i94bir", T.IntegerType()),
        T.StructField("arrdate", T.DateType()),
        T.StructField("depdate", T.DateType()),
        T.StructField("airline", T.StringType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("i94addr", T.StringType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
FACT_PARTITION_COLUMNS = ("i94yr", "i94mon")

# --- dimensions ----------------------------------------------------------------------------

DATES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("dayofweek", T.IntegerType()),
        T.StructField("dayofyear", T.IntegerType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

# Race labels as spelled in the demographics export, with the column each one becomes.
RACES = (
    ("American Indian and Alaska Native", "american_indian_and_alaska_native"),
    ("Asian", "asian"),
    ("Black or African-American", "black_or_african_american"),
    ("Hispanic or Latino", "hispanic_or_latino"),
    ("White", "white"),
)
RACE_COLUMNS = tuple(column for _, column in RACES)

STATES_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("male_population", T.LongType()),
        T.StructField("female_population", T.LongType()),
        T.StructField("total_population", T.LongType()),
    ]
    + [T.StructField(column, T.LongType()) for column in RACE_COLUMNS]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("ident", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("iso_country", T.StringType()),
        T.StructField("iata_code", T.StringType()),
    ]
)

# Warehouse tables in load order: name -> (schema, key, partition columns).
WAREHOUSE_TABLES = {
    "arrivals": (FACT_SCHEMA, ("cicid",), FACT_PARTITION_COLUMNS),
    "weather": (WEATHER_SCHEMA, ("country_code",), ()),
    "states": (STATES_SCHEMA, ("state_code",), ()),
    "airports": (AIRPORTS_SCHEMA, ("ident",), ()),
    "dates": (DATES_SCHEMA, ("date",), ()),
}

# --- country name alignment ----------------------------------------------------------------

# Temperature-side spellings (after upper-casing) that differ from the lookup's names.
WEATHER_NAME_ALIASES = {
    "ZANTRIA (REPUBLIC OF THE)": "ZANTRIA",
    "CÔTE D'ELVARRE": "ELVARRE COAST",
}

# Lookup-side names (exact, case-sensitive) rewritten to the names the temperature data uses.
LOOKUP_NAME_ALIASES = {
    "INVALID: VESTORIA": "VESTORIA",
    "INVALID: OSTMARK": "OSTMARK",
    "MARQUAND, PRC": "MARQUAND",
    "TALO-BRISSE": "TALO BRISSE",
}

# --- code labels ---------------------------------------------------------------------------

# Transport mode codes of the arrival record.
MODE_LABELS = {1: "air", 2: "sea", 3: "land", 9: "not reported"}

# Climate band bounds in degrees Celsius: cold < 10 <= mild < 20 <= hot.
CLIMATE_BOUNDS = (10.0, 20.0)

# Raw input schemas of the CSV exports, used when reading text with declared types.
TEMPERATURES_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("AverageTemperature", T.DoubleType()),
        T.StructField("AverageTemperatureUncertainty", T.DoubleType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Latitude", T.StringType()),
        T.StructField("Longitude", T.StringType()),
    ]
)

AIRPORT_CODES_SCHEMA = T.StructType(
    [
        T.StructField("ident", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("elevation_ft", T.IntegerType()),
        T.StructField("continent", T.StringType()),
        T.StructField("iso_country", T.StringType()),
        T.StructField("iso_region", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("gps_code", T.StringType()),
        T.StructField("iata_code", T.StringType()),
        T.StructField("local_code", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ]
)

DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("male_population", T.IntegerType()),
        T.StructField("female_population", T.IntegerType()),
        T.StructField("total_population", T.IntegerType()),
        T.StructField("number_of_veterans", T.IntegerType()),
        T.StructField("foreign_born", T.IntegerType()),
        T.StructField("average_household_size", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
)

ARRIVAL_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("cicid", T.LongType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("dtadfile", T.StringType()),
        T.StructField("visapost", T.StringType()),
        T.StructField("occup", T.StringType()),
        T.StructField("entdepa", T.StringType()),
        T.StructField("entdepd", T.StringType()),
        T.StructField("entdepu", T.StringType()),
        T.StructField("matflag", T.StringType()),
        T.StructField("biryear", T.DoubleType()),
        T.StructField("dtaddto", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("insnum", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("admnum", T.DoubleType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as Spark SQL DDL, e.g. ``cicid BIGINT, i94yr INT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
