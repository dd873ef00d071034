"""The warehouse: stage the five tables, create catalog tables, load them in full, check them.

A daily run is one Spark application. Every step can be repeated safely: staging replaces its
folder, table creation is ``IF NOT EXISTS``, and a load clears the table before copying the
staged rows in. So a run stopped after any step reaches the same warehouse when it is started
again from the beginning, with no doubled or partial rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.plans.dimensions import (
    airports_dimension,
    dates_dimension,
    states_dimension,
    weather_dimension,
)
from landfall.plans.fact import build_fact, read_staged_fact, stage_fact
from landfall.schemas import FACT_COLUMNS, WAREHOUSE_TABLES, ddl
from landfall.sinks.parquet import write_parquet
from landfall.sources.tables import read_table

_log = logging.getLogger(__name__)

TABLES = tuple(WAREHOUSE_TABLES)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class StagingError(ValueError):
    """Staged data is missing or does not fit the table; the table was left untouched."""


class QualityGateError(ValueError):
    """One or more warehouse tables are empty or missing; ``report`` holds every table's row."""

    def __init__(self, failed: Sequence[str], report: list):
        super().__init__(f"quality gate failed for tables: {', '.join(failed)}")
        self.failed = list(failed)
        self.report = report


@dataclass(frozen=True)
class Warehouse:
    """Where a warehouse lives: staging folder, catalog database and its folder."""

    staging_root: str
    database: str
    location: str

    def staged(self, table: str) -> str:
        return f"{self.staging_root.rstrip('/')}/{table}"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; the declared schema spares reading any file."""
    try:
        spark.read.schema("any int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


# --- create -----------------------------------------------------------------------------------


def create_tables(spark: SparkSession, wh: Warehouse, tables: Sequence[str] = TABLES) -> None:
    """Create the database and each typed table if absent; existing tables are kept as they are.

    Keys are kept as metadata in ``landfall.schemas`` (Parquet tables do not enforce them). The
    fact table is partitioned by extract year and month, like its staged folder.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}` LOCATION '{wh.location}'")
    for name in tables:
        schema, _, partitions = WAREHOUSE_TABLES[name]
        part = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        # The explicit location lets a new application without the old catalog find the data again.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.table(name)} ({ddl(schema)}) USING parquet{part} "
            f"LOCATION '{wh.location.rstrip('/')}/{name}'"
        )
        if partitions and path_exists(spark, f"{wh.location.rstrip('/')}/{name}"):
            spark.catalog.recoverPartitions(wh.table(name))


COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_partition", T.BooleanType()),
        T.StructField("is_key", T.BooleanType()),
        T.StructField("staged_rows", T.LongType()),
    ]
)


def describe_tables(spark: SparkSession, wh: Warehouse, tables: Sequence[str] = TABLES) -> DataFrame:
    """Each created table's columns from the catalog, with its key and partition columns and
    the number of staged rows waiting to be loaded (NULL when nothing is staged)."""
    staged = {}
    for table in tables:
        path = wh.staged(table)
        staged[table] = spark.read.parquet(path).count() if path_exists(spark, path) else None
    rows = []
    for table in tables:
        _, key, _ = WAREHOUSE_TABLES[table]
        for col in spark.catalog.listColumns(f"{wh.database}.{table}"):
            rows.append((table, col.name, col.dataType, bool(col.isPartition), col.name in key,
                         staged[table]))
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


# --- load -------------------------------------------------------------------------------------


_WIDENINGS = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.DoubleType: (T.FloatType, T.IntegerType, T.LongType),
}


def _widens(have: T.DataType, want: T.DataType) -> bool:
    """True when a staged type is the table's type or widens to it without loss."""
    return have == want or isinstance(have, _WIDENINGS.get(type(want), ()))


def _validated(spark: SparkSession, table: str, staged_path: str) -> DataFrame:
    """Staged rows arranged as ``table``'s columns, matched by name; raises StagingError."""
    schema = WAREHOUSE_TABLES[table][0]
    try:
        staged = spark.read.parquet(staged_path)
    except Exception as exc:
        raise StagingError(f"{table}: no readable staged data at {staged_path}") from exc
    have = {f.name: f.dataType for f in staged.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise StagingError(f"{table}: staged data lacks columns {missing}")
    wrong = [f.name for f in schema.fields if not _widens(have[f.name], f.dataType)]
    if wrong:
        raise StagingError(f"{table}: staged columns {wrong} have the wrong type")
    return staged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_full_refresh(spark: SparkSession, wh: Warehouse, table: str) -> None:
    """Replace all rows of ``table`` with its staged rows, matching columns by name.

    The staged data is validated first; if it is missing or does not fit, the table keeps its
    previous rows. Then one overwrite replaces all rows; a load that fails is run again.
    """
    rows = _validated(spark, table, wh.staged(table))
    target_cols = spark.table(wh.table(table)).columns
    writer = rows.select(*target_cols).write.option("partitionOverwriteMode", "static")
    writer.insertInto(wh.table(table), overwrite=True)
    _log.info("loaded %s from staging", table)


def load_full_refresh_jdbc(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Replace all rows of an outside warehouse's ``table`` over JDBC.

    The table is truncated rather than dropped, so its DDL (keys, grants) stays. Connection
    properties are passed through and never logged.
    """
    df.write.mode("overwrite").option("truncate", True).jdbc(url, table, properties=properties)
    _log.info("loaded %s over JDBC", table)


# --- check ------------------------------------------------------------------------------------


def quality_report(spark: SparkSession, wh: Warehouse, tables: Sequence[str] = TABLES) -> list:
    """(table_name, row_count, passed) for every table; a missing table has a NULL count.

    All counts run as one job over the union of the tables' counts.
    """
    present = [t for t in tables if spark.catalog.tableExists(f"{wh.database}.{t}")]
    counts = {}
    if present:
        parts = [
            spark.table(wh.table(t)).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(t).alias("t"), "n"
            )
            for t in present
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = {r["t"]: r["n"] for r in union.collect()}
    return [(t, counts.get(t), counts.get(t) is not None and counts[t] >= 1) for t in tables]


def quality_gate(spark: SparkSession, wh: Warehouse, tables: Sequence[str] = TABLES) -> DataFrame:
    """Check every table, then fail with one error naming all empty or missing tables.

    Returns the report as a DataFrame when every table passes.
    """
    report = quality_report(spark, wh, tables)
    failed = [t for t, _, ok in report if not ok]
    if failed:
        raise QualityGateError(failed, report)
    return spark.createDataFrame(report, REPORT_SCHEMA)


# --- the daily run ----------------------------------------------------------------------------

STEPS = (
    "stage_arrivals", "stage_dates", "stage_weather", "stage_states", "stage_airports",
    "create", "load_arrivals", "load_weather", "load_states", "load_airports", "load_dates",
    "check",
)


def daily_run(
    spark: SparkSession,
    raw_root: str,
    wh: Warehouse,
    until: str | None = None,
    balance_fact_files: bool = True,
) -> DataFrame | None:
    """Build, stage, create, load and check the five tables from the raw tables in ``raw_root``.

    The dates dimension is derived from the staged fact, reading only its two date columns.
    ``until`` names a step after which the run stops (returning None); running again without it
    finishes the warehouse. ``balance_fact_files`` rebalances the fact on its month columns
    before staging, for raw input that is not clustered by month. Returns the quality report.
    """
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}")

    def raw(name: str) -> DataFrame:
        return read_table(spark, raw_root, name)

    builds = {
        "stage_arrivals": lambda: stage_fact(
            build_fact(raw("arrival_records")), wh.staged("arrivals"),
            balance_files=balance_fact_files,
        ),
        "stage_dates": lambda: write_parquet(
            dates_dimension(read_staged_fact(spark, wh.staged("arrivals"))), wh.staged("dates")
        ),
        "stage_weather": lambda: write_parquet(
            weather_dimension(raw("city_temperatures"), raw("country_codes")),
            wh.staged("weather"),
        ),
        "stage_states": lambda: write_parquet(
            states_dimension(raw("city_demographics")), wh.staged("states")
        ),
        "stage_airports": lambda: write_parquet(
            airports_dimension(raw("airport_codes")), wh.staged("airports")
        ),
        "create": lambda: create_tables(spark, wh),
    }
    for table in TABLES:
        builds[f"load_{table}"] = (lambda t: lambda: load_full_refresh(spark, wh, t))(table)
    for step in STEPS[:-1]:
        builds[step]()
        _log.info("daily run: %s done", step)
        if step == until:
            return None
    return quality_gate(spark, wh)


def warehouse_rows(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """A warehouse table's rows in its declared column order."""
    schema = WAREHOUSE_TABLES[table][0]
    cols = FACT_COLUMNS if table == "arrivals" else [f.name for f in schema.fields]
    return spark.table(wh.table(table)).select(*cols)
