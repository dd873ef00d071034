"""Incremental warehouse runs reach the tables of one full build, also when stopped on the way."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from landfall import jobs
from landfall.plans import incremental, warehouse
from landfall.plans.dimensions import dates_dimension
from landfall.session import scratch_path


def tables(spark, wh):
    return {t: sorted(map(tuple, warehouse.warehouse_rows(spark, wh, t).collect()), key=repr) for t in warehouse.TABLES}


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """Three datasets, the last two of them with rows of one month."""
    earlier, current = jobs.landed_arrivals(spark, sf0001)
    parts = [earlier, current.filter("cicid % 3 = 0"), current.filter("cicid % 3 > 0")]
    paths = [scratch_path(spark, "some landed") for _ in parts]  # the name has a space
    for part, path in zip(parts, paths):
        part.repartition(2).write.parquet(path)
    return paths


@pytest.fixture(scope="module")
def full(spark, sf0001):
    fact = jobs.build_fact(jobs.landed_arrivals(spark, sf0001)[0]).union(jobs.fact(spark, sf0001))
    built = {
        "arrivals": fact, "dates": dates_dimension(fact), "weather": jobs.weather(spark, sf0001),
        "states": jobs.states(spark, sf0001), "airports": jobs.airports(spark, sf0001),
    }
    return {t: sorted(map(tuple, rows.collect()), key=repr) for t, rows in built.items()}


@pytest.mark.parametrize("stops", [(), incremental.STEPS[:-1]], ids=["without stops", "stopped after every step"])
def test_runs_equal_a_full_build(spark, sf0001, landed, full, stops):
    wh = jobs.new_warehouse(spark, "incremental")
    incremental.incremental_run(spark, landed[:1], sf0001, wh)
    for step in stops:
        assert incremental.incremental_run(spark, landed[:2], sf0001, wh, until=step) is None
    report = incremental.incremental_run(spark, landed, sf0001, wh).collect()
    assert {r.table_name: r.row_count for r in report} == {t: len(rows) for t, rows in full.items()}
    assert tables(spark, wh) == full
    if not stops:
        assert incremental.new_files(spark, landed, wh) == []
        incremental.incremental_run(spark, landed, sf0001, wh)
        assert tables(spark, wh) == full


def test_uncommitted_rows_are_not_seen_and_a_lost_catalog_is_rebuilt(spark, sf0001, landed, full):
    wh = jobs.new_warehouse(spark, "incremental")
    incremental.incremental_run(spark, landed[:1], sf0001, wh)
    before = warehouse.warehouse_rows(spark, wh, "arrivals").count()
    incremental.incremental_run(spark, landed, sf0001, wh, until="add_dates")
    assert warehouse.warehouse_rows(spark, wh, "arrivals").count() == before
    new = warehouse.Warehouse(wh.staging_root, wh.database + "_again", wh.location)
    incremental.incremental_run(spark, landed, sf0001, new)
    assert tables(spark, new) == full


def test_nothing_landed(spark, sf0001):
    wh = jobs.new_warehouse(spark, "incremental")
    with pytest.raises(warehouse.QualityGateError) as error:
        incremental.incremental_run(spark, [], sf0001, wh)
    assert set(error.value.failed) == {"arrivals", "dates"}
    with pytest.raises(AnalysisException):
        incremental.incremental_run(spark, [f"{wh.location}/missing"], sf0001, wh)
