"""Builds that replace what an earlier run left, and gaps filled by hand-worked lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall import jobs
from landfall.plans.climate import temperature_gap_fill
from landfall.plans.fact import build_fact, read_staged_fact, reload_month, stage_fact
from landfall.sources.tables import read_table


def test_reload_of_an_emptied_month_leaves_only_the_others(spark, sf0001, tmp_path):
    raw, staged = read_table(spark, sf0001, "arrival_records"), str(tmp_path / "fact")
    stage_fact(build_fact(raw), staged)
    before = {r.i94mon: r["count"] for r in read_staged_fact(spark, staged).groupBy("i94mon").count().collect()}
    reload_month(spark, raw.where("i94mon <> 7"), staged, 2016, 7)
    after = {r.i94mon: r["count"] for r in read_staged_fact(spark, staged).groupBy("i94mon").count().collect()}
    assert after == {m: n for m, n in before.items() if m != 7}
    reload_month(spark, raw, staged, 2016, 7)
    assert read_staged_fact(spark, staged).count() == sum(before.values())


@pytest.mark.parametrize("name", ["arrivals_fact", "dates_dimension", "weather_dimension", "states_dimension", "airports_dimension"])
def test_second_build_replaces_the_first(spark, sf0001, tmp_path, name):
    build, target = getattr(jobs, f"{name}_build"), str(tmp_path / name)
    expected = build(spark, sf0001, target).count()
    assert build(spark, sf0001, target).count() == expected > 0


def test_gaps_at_the_start_middle_and_end(spark):
    readings = [None, 10.0, None, None, 16.0, None]
    rows = [(f"2000-{m:02d}-01", t, "Town", "Land", "1N", "2E") for m, t in enumerate(readings, 1)]
    table = spark.createDataFrame(
        rows, "dt string, AverageTemperature double, City string, Country string, Latitude string, Longitude string"
    )
    filled = temperature_gap_fill(table).orderBy("dt").select("temperature", "filled").collect()
    assert [(r[0] and round(r[0], 6), r[1]) for r in filled] == [
        (None, False), (10.0, False), (12.0, True), (14.0, True), (16.0, False), (None, False)
    ]


def test_warehouse_is_found_again_without_its_catalog(spark, sf0001):
    """Dropping the database from the catalog stands for a new application that has none."""
    from landfall.plans import warehouse

    wh = jobs.new_warehouse(spark, "forgotten")
    report = warehouse.daily_run(spark, sf0001, wh).collect()
    for table in warehouse.TABLES:
        spark.sql(f"DROP TABLE {wh.table(table)}")
    assert warehouse.daily_run(spark, sf0001, wh).collect() == report
    assert spark.table(wh.table("arrivals")).agg(F.count("*")).first()[0] > 0
