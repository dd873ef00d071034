"""Invariants of the builds and queries, and the shape of their physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from landfall import jobs
from landfall.plans import analytics, dimensions
from landfall.plans.fact import read_staged_fact, stage_fact


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_fact_keeps_every_row(spark, root):
    raw = jobs.read_table(spark, root, "arrival_records")
    fact = jobs.fact(spark, root)
    assert fact.count() == raw.count()
    assert sorted(r[0] for r in fact.select("cicid").collect()) == sorted(
        r[0] for r in raw.select("cicid").collect()
    )


def test_dimension_keys_unique_and_present(spark, root):
    for df, key in (
        (jobs.weather(spark, root), "country_code"),
        (jobs.states(spark, root), "state_code"),
        (dimensions.dates_dimension(jobs.fact(spark, root)), "date"),
        (jobs.airports(spark, root), "ident"),
    ):
        stats = df.agg(F.count(F.lit(1)), F.countDistinct(key), F.count(key)).first()
        assert stats[0] == stats[1] == stats[2], key


def test_weather_has_one_row_per_lookup_row(spark, root):
    assert jobs.weather(spark, root).count() == jobs.read_table(spark, root, "country_codes").count()


def test_every_fact_date_is_a_dates_row(spark, root):
    fact = jobs.fact(spark, root)
    dates = dimensions.dates_dimension(fact)
    for col in ("arrdate", "depdate"):
        missing = fact.filter(F.col(col).isNotNull()).join(
            dates, fact[col] == dates["date"], "left_anti"
        )
        assert missing.count() == 0


def test_band_and_state_arrivals_sum_to_the_fact(spark, root):
    n = jobs.fact(spark, root).count()
    assert jobs.arrivals_by_climate(spark, root).agg(F.sum("arrivals")).first()[0] == n
    assert jobs.arrivals_by_state(spark, root).agg(F.sum("arrivals")).first()[0] == n
    rollup = jobs.arrivals_rollup_port_month(spark, root)
    for level in range(4):
        assert rollup.filter(F.col("level") == level).agg(F.sum("arrivals")).first()[0] == n


def test_port_lists_partition_the_ports(spark, root):
    ports = {r[0] for r in jobs.fact(spark, root).select("i94port").distinct().collect()}
    with_airport = {r[0] for r in jobs.port_airport_match(spark, root).collect()}
    without = {r[0] for r in jobs.ports_without_airport(spark, root).collect()}
    assert with_airport | without == ports and not with_airport & without


def test_no_python_in_the_builds(spark, sf001):
    for df in (jobs.fact(spark, sf001), jobs.weather(spark, sf001), jobs.states(spark, sf001),
               jobs.busiest_port_by_month(spark, sf001), jobs.enriched_arrivals(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.weather(spark, sf001))
    assert "StringStartsWith(dt,2013)" in plan


def test_month_filter_prunes_partitions(spark, sf001, scratch):
    stage_fact(jobs.fact(spark, sf001), f"{scratch}/fact")
    plan = _plan(read_staged_fact(spark, f"{scratch}/fact", 2016, 7))
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and "(i94mon" in filters[0] and "= 7)" in filters[0]


def test_star_join_broadcasts_dimensions(spark, sf001):
    df = analytics.enriched_arrivals(
        jobs.fact(spark, sf001), jobs.weather(spark, sf001), jobs.states(spark, sf001),
        weather_rows=288, states_rows=1000,
    )
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_projection_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.busiest_port_by_month(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert schema.strip() == "ReadSchema: struct<i94yr:double,i94mon:double,i94port:string>"


def test_dedup_reports_removed_repeats(spark, root, scratch):
    from landfall.plans.fact import stage_deduplicated

    raw = jobs.read_table(spark, root, "arrival_records")
    report = stage_deduplicated(jobs.fact(spark, root), f"{scratch}/dedup")
    distinct = raw.select("cicid").distinct().count()
    assert (report.rows_in, report.rows_out) == (raw.count(), distinct)
    assert report.removed == raw.count() - distinct > 0
