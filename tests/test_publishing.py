"""Published counts against plain Python, on arrivals made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from landfall.plans import publishing

SCHEMA = "cicid long, i94yr int, i94mon int, arrdate date"


def estimates(backfill, current):
    """(year, month) -> delivered and estimated, by the textbook triangle of months and delays."""
    rows = [(12 * y + m - 1, k, i, d) for k, table in enumerate((current, backfill)) for i, y, m, d in table]
    first, last = min(r[0] for r in rows), max(r[0] for r in rows)
    chosen = {}
    for row in sorted(rows, key=lambda r: r[:2]):
        chosen.setdefault(row[2], row)
    cells = Counter()
    for extract, _, _, day in chosen.values():
        month = day and 12 * day.year + day.month - 1
        if day and first <= month <= extract:
            cells[month, extract - month] += 1
    upto = lambda m, d: sum(cells[m, e] for e in range(d + 1))
    found = {}
    for m in range(first, last + 1):
        estimate = delivered = upto(m, last - m)
        for d in range(last - m + 1, last - first + 1):
            seen = range(first, last - d + 1)
            before = sum(upto(x, d - 1) for x in seen)
            estimate *= sum(upto(x, d) for x in seen) / before if before else 1
        found[m // 12, m % 12 + 1] = (delivered, pytest.approx(estimate))
    return found


def test_completed_counts_match_the_triangle(spark):
    pick = random.Random(8)
    tables = []
    for year in (2015, 2016):
        rows = []
        for _ in range(300):
            month = pick.choice([1, 2, 3, 5, 11, 12])
            day = datetime.date(year, month, 9) - datetime.timedelta(pick.choice([0, 0, 0, 31, 62, 100, -40]))
            rows.append((pick.randrange(450), year, month, pick.choice([day] * 9 + [None])))
        # Within one extract, a record id has one version.
        tables.append(list({(r[0], r[2]): r for r in rows}.values()))
    got = publishing.completed_counts(*(spark.createDataFrame(t, SCHEMA) for t in tables))
    assert {(r.year, r.month): (r.delivered, r.estimated) for r in got.collect()} == estimates(*tables)
    nothing = spark.createDataFrame([], SCHEMA)
    assert publishing.completed_counts(nothing, nothing).count() == 0


def test_release_joins_small_groups_and_withholds_the_rest(spark):
    groups = [("NY", "F", 31, 3), ("NY", "F", 39, 1), ("CA", "F", 35, 2), (None, "M", -1, 2), ("CA", None, None, 1)]
    rows = [(2016, 1, 5, a, g, b) for a, g, b, n in groups for _ in range(n)] + [(2016, 2, 5, "NY", "F", 31)]
    table = spark.createDataFrame(rows, "i94yr int, i94mon int, i94res int, i94addr string, gender string, i94bir int")
    got = {tuple(r) for r in publishing.anonymised_release(table, 3).collect()}
    assert got == {(0, 2016, 1, 5, "NY", "F", 31, 3), (2, 2016, 1, 5, None, "F", 30, 3), (3, 2016, 1, 5, None, None, None, 3)}


def test_release_reads_records_once_and_counts_them_apart_from_their_sorting(spark):
    fields = "cicid long, i94yr int, i94mon int, i94res int, i94addr string, gender string, i94bir int"
    records = spark.createDataFrame([(1, 2016, 1, 5, "NY", "F", 31)], fields).dropDuplicates(["cicid"])
    plan = publishing.anonymised_release(records)._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("Scan ExistingRDD" in line for line in plan) == 1
    # Copies are removed by sorting; what follows in the same task would be held beside it.
    above = [plan[at - 1] for at, line in enumerate(plan) if "SortAggregate" in line]
    assert above and all("Exchange" in line for line in above)


def test_release_sends_records_to_be_counted_without_their_ids(spark):
    fields = "cicid long, i94yr int, i94mon int, i94res int, i94addr string, gender string, i94bir int"
    records = spark.createDataFrame([(1, 2016, 1, 5, "NY", "F", 31)], fields).dropDuplicates(["cicid"])
    plan = publishing.anonymised_release(records)._jdf.queryExecution().executedPlan().toString().splitlines()
    last = next(at for at, line in enumerate(plan) if "SortAggregate" in line)
    assert "Exchange" in plan[last - 1] and "cicid" not in plan[last - 1]
    # Only four exchanges follow the removal of copies: records, their counts, and the levels' groups.
    assert sum("Exchange" in line for line in plan[:last]) == 4


def test_release_of_a_large_group_of_nulls_and_of_nothing(spark):
    fields = "cicid long, i94yr int, i94mon int, i94res int, i94addr string, gender string, i94bir int"
    large = [(i, 2016, 1, 5, "NY", "F", 31) for i in range(900)]
    nulls = [(1000 + i, *6 * [None]) for i in range(12)]
    nameless = [(None, 2016, 2, 5, "ny", None, -1)] * 10
    got = publishing.anonymised_release(spark.createDataFrame(large + nulls + nameless, fields).repartition(5))
    assert {tuple(r) for r in got.collect()} == {
        (0, 2016, 1, 5, "NY", "F", 31, 900), (0, *6 * [None], 12), (0, 2016, 2, 5, "ny", None, -1, 10),
    }
    assert publishing.anonymised_release(spark.createDataFrame([], fields)).count() == 0
