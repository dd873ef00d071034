"""Approximate queries stay within their stated error of exact answers computed here."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall import jobs
from landfall.plans import sketches


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_distinct_admissions_within_five_percent(spark, data_root, size):
    root = f"{data_root}/{size}"
    got = {r[0]: r[1] for r in jobs.approx_distinct_admissions_by_country(spark, root).collect()}
    raw = jobs.read_table(spark, root, "arrival_records")
    exact = {
        r[0]: r[1]
        for r in raw.groupBy(jobs.fact_columns()[4]).agg(F.countDistinct("admnum")).collect()
    }
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= (2 if n < 40 else 0.05 * n), (code, got[code], n)


def test_age_quantiles_rank_error(spark, sf001):
    got = jobs.approx_age_quantiles_by_port(spark, sf001).collect()
    ages = {}
    for port, age in jobs.fact(spark, sf001).filter("i94bir IS NOT NULL").select(
        "i94port", "i94bir"
    ).collect():
        ages.setdefault(port, []).append(age)
    assert {r["i94port"] for r in got} == set(ages)
    for r in got:
        values = sorted(ages[r["i94port"]])
        n = len(values)
        assert r["travellers"] == n
        for q, v in ((0.5, r["age_p50"]), (0.9, r["age_p90"])):
            positions = [i for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_top_ports_bounds(spark, sf001):
    got = jobs.approx_top_ports(spark, sf001).collect()
    counts = Counter(r[0] for r in jobs.fact(spark, sf001).select("i94port").collect())
    n = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    assert len(got) == 10
    returned = {r[0] for r in got}
    for port, est in got:
        assert counts[port] >= c10 - 0.001 * n and abs(est - counts[port]) <= 0.001 * n
    assert all(p in returned for p, c in counts.items() if c > c10 + 0.001 * n)


@pytest.mark.parametrize("seed", [42, 1, 2, 3])
def test_stratified_sample_is_repeatable_and_within_bounds(spark, sf001, seed):
    first = jobs.arrivals_stratified_sample(spark, sf001, seed=seed)
    second = jobs.arrivals_stratified_sample(spark, sf001, seed=seed)
    rows = sorted(map(tuple, first.collect()), key=repr)
    assert rows == sorted(map(tuple, second.collect()), key=repr)
    kept = Counter(r[5] for r in rows)
    fact_rows = Counter(map(tuple, jobs.fact(spark, sf001).collect()))
    sizes = Counter()
    for row, n in fact_rows.items():
        sizes[row[5]] += n
    for port, n in sizes.items():
        assert abs(kept[port] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, (port, n, kept[port])
    assert all(fact_rows[r] >= c for r, c in Counter(rows).items())


def test_sample_keeps_rows_without_a_stratum(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 2 == 0, "s").alias("s"), "id")
    counts = dict(sketches.stratified_sample(df, "s", 0.1, row_id=["id"]).groupBy("s").count().collect())
    assert set(counts) == {"s", None} and all(abs(n - 1000) <= 4 * math.sqrt(1000) + 1 for n in counts.values())


def test_per_stratum_rates(spark):
    df = spark.range(20000).select(
        (F.col("id") % 2).cast("string").alias("s"), F.col("id")
    )
    out = sketches.stratified_sample(df, "s", {"0": 0.5, "1": 0.0}, seed=7, row_id=["id"])
    counts = dict(out.groupBy("s").count().collect())
    assert "1" not in counts and abs(counts["0"] - 5000) < 4 * math.sqrt(5000 * 0.5)
