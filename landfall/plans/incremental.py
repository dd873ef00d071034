"""Incremental warehouse runs: load only what has landed since the last run.

Each run writes the new arrivals to a load folder of their own. One small file then commits the load: it
lists the landed files it came from, so data and record of what is loaded appear together. The arrivals
table is a view over the committed loads. A run stopped before the commit leaves a load folder that
nobody sees and that the next run replaces; one stopped later finds the load committed and goes on from
there. So no row is lost or doubled, whatever the step.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.dimensions import (
    airports_dimension,
    dates_dimension,
    states_dimension,
    weather_dimension,
)
from landfall.plans.fact import build_fact
from landfall.plans.warehouse import (
    Warehouse,
    create_tables,
    load_full_refresh,
    path_exists,
    quality_gate,
)
from landfall.schemas import FACT_COLUMNS, FACT_PARTITION_COLUMNS, FACT_SCHEMA, ddl
from landfall.sinks.parquet import write_parquet, write_partitioned
from landfall.sources.tables import read_table

_log = logging.getLogger(__name__)

DIMENSIONS = ("weather", "states", "airports")
STEPS = (
    "stage_arrivals", *(f"stage_{t}" for t in DIMENSIONS), "create", *(f"load_{t}" for t in DIMENSIONS),
    "add_dates", "commit", "publish", "check",
)
_LEDGER = "load_no int, file string"


def _loads(wh: Warehouse) -> str:
    return f"{wh.location.rstrip('/')}/arrivals_loads"


def _ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The landed files of every committed load."""
    path = f"{wh.location.rstrip('/')}/arrivals_ledger"
    return spark.read.schema(_LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _LEDGER)


def landed_files(spark: SparkSession, landed: Sequence[str]) -> list[str]:
    """The data files of the landed datasets, found by listing and without reading rows."""
    return sorted({unquote(f) for path in landed for f in spark.read.schema("cicid long").parquet(path).inputFiles()})


def new_files(spark: SparkSession, landed: Sequence[str], wh: Warehouse) -> list[str]:
    """Landed files that no committed load has read."""
    files = spark.createDataFrame([(f,) for f in landed_files(spark, landed)], "file string")
    return [r.file for r in files.join(_ledger(spark, wh), "file", "left_anti").orderBy("file").collect()]


def _publish(spark: SparkSession, wh: Warehouse, last: int) -> None:
    """Let the arrivals table show the loads up to number ``last``.

    The view selects folders by number, so it stays this short however many loads there are, and
    filters on year and month still skip folders.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.table('arrivals_loads')} (load_no INT, {ddl(FACT_SCHEMA)}) USING parquet "
        f"PARTITIONED BY (load_no, {', '.join(FACT_PARTITION_COLUMNS)}) LOCATION '{_loads(wh)}'"
    )
    spark.catalog.recoverPartitions(wh.table("arrivals_loads"))
    spark.catalog.refreshTable(wh.table("arrivals_loads"))
    spark.sql(
        f"CREATE OR REPLACE VIEW {wh.table('arrivals')} AS "
        f"SELECT {', '.join(FACT_COLUMNS)} FROM {wh.table('arrivals_loads')} WHERE load_no <= {last}"
    )


def _add_dates(spark: SparkSession, wh: Warehouse, load_path: str) -> None:
    """Append the days of a load that the dates table does not have yet."""
    days = dates_dimension(spark.read.schema(FACT_SCHEMA).parquet(load_path))
    known = spark.table(wh.table("dates"))
    fresh = days.join(known.select("date"), "date", "left_anti").checkpoint()
    fresh.select(*known.columns).write.insertInto(wh.table("dates"))


def incremental_run(
    spark: SparkSession, landed: Sequence[str], raw_root: str, wh: Warehouse, until: str | None = None
) -> DataFrame | None:
    """Load the arrivals that landed since the last run, refresh the dimensions, check all tables.

    ``landed`` are the datasets of raw arrival records landed so far; a landed file never changes. The
    other raw tables are read from ``raw_root``. Arrival rows that an earlier run has loaded are not
    read again. The warehouse ends up with the tables of one full run over everything landed, and a
    run with nothing new changes none. ``until`` names a step after which the run stops, returning
    None. Returns the quality report. A database filled by ``daily_run`` can't be continued here, as
    its arrivals table is not made of loads.
    """
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}")
    files = new_files(spark, landed, wh)
    done = _ledger(spark, wh).agg(F.max("load_no")).first()[0] or 0
    load_no = done + 1 if files else done
    load_path = f"{_loads(wh)}/load_no={load_no}"

    def raw(name: str) -> DataFrame:
        return read_table(spark, raw_root, name)

    def commit() -> None:
        entry = spark.createDataFrame([(load_no, f) for f in files], _LEDGER).coalesce(1)
        entry.write.mode("append").parquet(f"{wh.location.rstrip('/')}/arrivals_ledger")

    builds = {
        "weather": lambda: weather_dimension(raw("city_temperatures"), raw("country_codes")),
        "states": lambda: states_dimension(raw("city_demographics")),
        "airports": lambda: airports_dimension(raw("airport_codes")),
    }
    steps = {
        "stage_arrivals": lambda: write_partitioned(
            build_fact(spark.read.parquet(*files)), load_path, FACT_PARTITION_COLUMNS
        ),
        "create": lambda: create_tables(spark, wh, [*DIMENSIONS, "dates"]),
        "add_dates": lambda: _add_dates(spark, wh, load_path),
        "commit": commit,
        "publish": lambda: _publish(spark, wh, load_no),
    }
    for table in DIMENSIONS:
        steps[f"stage_{table}"] = lambda t=table: write_parquet(builds[t](), wh.staged(t))
        steps[f"load_{table}"] = lambda t=table: load_full_refresh(spark, wh, t)
    for step in STEPS[:-1]:
        if files or step not in ("stage_arrivals", "add_dates", "commit"):
            if load_no or step != "publish":
                steps[step]()
        _log.info("incremental run, load %s: %s done", load_no, step)
        if step == until:
            return None
    return quality_gate(spark, wh)
