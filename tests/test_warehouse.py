"""The warehouse run: idempotent steps, restart after any step, validated loads, the gate."""

from __future__ import annotations

import pytest

from landfall import jobs
from landfall.plans import warehouse
from tests.support import assert_same_rows


def _tables(spark, wh):
    return {t: sorted(map(tuple, warehouse.warehouse_rows(spark, wh, t).collect()), key=repr)
            for t in warehouse.TABLES}


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001):
    wh = jobs.new_warehouse(spark, "uninterrupted")
    report = warehouse.daily_run(spark, sf0001, wh).collect()
    return report, _tables(spark, wh)


def test_daily_run_twice_gives_same_tables(spark, sf0001, uninterrupted):
    wh = jobs.new_warehouse(spark, "twice")
    first = warehouse.daily_run(spark, sf0001, wh).collect()
    second = warehouse.daily_run(spark, sf0001, wh).collect()
    assert first == second == uninterrupted[0]
    assert _tables(spark, wh) == uninterrupted[1]
    assert all(r["passed"] for r in first)


@pytest.mark.parametrize("step", ["stage_dates", "create", "load_arrivals", "load_airports"])
def test_restart_after_stop_matches_one_run(spark, sf0001, uninterrupted, step):
    wh = jobs.new_warehouse(spark, f"restart-{step}")
    assert warehouse.daily_run(spark, sf0001, wh, until=step) is None
    report = warehouse.daily_run(spark, sf0001, wh).collect()
    assert report == uninterrupted[0]
    assert _tables(spark, wh) == uninterrupted[1]


def test_gate_reports_every_table_then_fails(spark, sf0001):
    wh = jobs.new_warehouse(spark, "gate")
    warehouse.daily_run(spark, sf0001, wh, until="load_weather")
    spark.sql(f"DROP TABLE {wh.table('dates')}")
    with pytest.raises(warehouse.QualityGateError) as err:
        warehouse.quality_gate(spark, wh)
    report = {t: (n, ok) for t, n, ok in err.value.report}
    assert report["arrivals"][1] and report["weather"][1]
    assert report["states"] == (0, False) and report["airports"] == (0, False)
    assert report["dates"] == (None, False)
    assert set(err.value.failed) == {"states", "airports", "dates"}
    for name in ("states", "airports", "dates"):
        assert name in str(err.value)


def test_failed_load_keeps_previous_rows(spark, sf0001):
    wh = jobs.new_warehouse(spark, "keep")
    warehouse.daily_run(spark, sf0001, wh)
    before = warehouse.warehouse_rows(spark, wh, "airports").collect()
    broken = warehouse.Warehouse(f"{wh.staging_root}-missing", wh.database, wh.location)
    with pytest.raises(warehouse.StagingError):
        warehouse.load_full_refresh(spark, broken, "airports")
    assert_same_rows(warehouse.warehouse_rows(spark, wh, "airports").collect(), before)


def test_reload_matches_columns_by_name(spark, sf0001):
    rows = jobs.warehouse_table_reload(spark, sf0001)
    assert rows.columns[:3] == ["cicid", "i94yr", "i94mon"]
    expected = jobs.fact(spark, sf0001)
    assert_same_rows(rows.collect(), expected.collect(), "reload")


def test_created_tables_follow_the_schemas(spark, sf0001):
    from landfall.schemas import WAREHOUSE_TABLES

    listing = jobs.warehouse_tables_create(spark, sf0001).collect()
    for table, (schema, key, partitions) in WAREHOUSE_TABLES.items():
        rows = [r for r in listing if r["table_name"] == table]
        assert sorted(r["column_name"] for r in rows) == sorted(schema.names)
        assert {r["column_name"] for r in rows if r["is_partition"]} == set(partitions)
        assert {r["column_name"] for r in rows if r["is_key"]} == set(key)
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        assert all(r["data_type"] == types[r["column_name"]] for r in rows)
    staged = {r["table_name"]: r["staged_rows"] for r in listing}
    assert staged["arrivals"] == jobs.fact(spark, sf0001).count()
    assert staged["weather"] == jobs.read_table(spark, sf0001, "country_codes").count()


def test_balanced_fact_files_give_the_same_warehouse(spark, sf0001, uninterrupted):
    wh = jobs.new_warehouse(spark, "balanced")
    report = warehouse.daily_run(spark, sf0001, wh, balance_fact_files=True).collect()
    assert report == uninterrupted[0]
    assert _tables(spark, wh) == uninterrupted[1]
