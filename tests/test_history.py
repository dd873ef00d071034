"""Several landed years on a few hand-made arrivals, and against plain Python. All rows are made up."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from landfall.plans import history, validation
from landfall.sources import csv
from tests.support import assert_same_rows

DAY = datetime.date(2015, 1, 1)
SCHEMA = "cicid long, i94yr int, i94mon int, visatype string, i94addr string, arrdate date, depdate date"


def day(n):
    return None if n is None else DAY + datetime.timedelta(n)


@pytest.fixture(scope="module")
def stays(spark):
    pick = random.Random(4)
    rows = []
    for i in range(500):
        arrived = pick.randrange(60)
        left = pick.choice([None, arrived, arrived + pick.randrange(30), arrived - 1])
        rows.append((i, 2015, 1, pick.choice("ABC"), pick.choice(["NY", "ny", None]), day(arrived), day(left)))
    rows.append((500, 2015, 1, "A", "NY", None, day(3)))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_latest_version_is_taken_whole(spark):
    old = [(1, 2015, 12, "A", "NY", day(1), None), (2, 2016, 2, "B", "NY", day(1), day(9)), (3, None, None, "C", None, None, None)]
    new = [(1, 2016, 1, "A", None, day(1), day(5)), (2, 2016, 2, "B", "CA", day(1), None), (2, 2016, 2, "B", "CA", day(1), None)]
    old, new = (spark.createDataFrame(t, SCHEMA) for t in (old, new))
    got = history.latest_versions([old, new]).collect()
    assert_same_rows(map(tuple, got), [tuple(r) for r in (*new.distinct().collect(), *old.filter("cicid = 3").collect())])


def kept(rows):
    return [r for r in rows if r[5] and (r[6] is None or r[6] >= r[5])]


def test_presence_is_a_running_balance(stays):
    rows, table = stays
    expected = []
    for state in {r[4] for r in rows}:
        own = [r for r in kept(rows) if r[4] == state]
        for d in {x for r in own for x in r[5:] if x}:
            arrived, departed = sum(r[5] == d for r in own), sum(r[6] == d for r in own)
            present = sum(r[5] <= d and (r[6] is None or r[6] > d) for r in own)
            expected.append((state, d, arrived, departed, present))
    assert_same_rows(map(tuple, history.travellers_present_by_state(table).collect()), expected)


def test_survival_equals_a_plain_estimate(stays, spark):
    rows, table = stays
    own = kept(rows)
    end, lengths = max(d for r in own for d in r[5:] if d), defaultdict(list)
    for r in own:
        lengths[r[3]].append((((r[6] or end) - r[5]).days, r[6] is not None))
    expected = []
    for visa, stayed in lengths.items():
        share = 1.0
        for n in sorted({n for n, left in stayed if left}):
            at_risk, left = sum(m >= n for m, _ in stayed), stayed.count((n, True))
            share *= 1 - left / at_risk
            expected.append((visa, n, at_risk, left, share))
    assert_same_rows(map(tuple, history.stay_survival_by_visa(table).collect()), expected)
    gone = spark.createDataFrame([(1, 2015, 1, "A", None, day(1), day(4)), (2, 2015, 1, "A", None, day(1), day(3))], SCHEMA)
    assert [r.share_staying for r in history.stay_survival_by_visa(gone).orderBy("days").collect()] == [0.5, 0.0]


def test_trend_tells_missing_months_from_empty_ones(spark):
    months = [("A", 2015, 1), ("B", 2015, 2), ("A", 2016, 1), ("A", 2016, 2), ("A", 2016, 2), ("A", 2016, 3)]
    table = spark.createDataFrame([(*m, 1) for m in months], "visatype string, i94yr int, i94mon int, x int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in history.visa_class_trend(table).collect()}
    assert len(got) == 10
    assert got["A", 2016, 2] == (2, 0, 2) and got["B", 2016, 2] == (0, 1, -1)
    assert got["B", 2016, 3] == (0, None, None) and got["A", 2015, 1] == (1, None, None)
    assert history.visa_class_trend(table.limit(0)).count() == 0


def test_change_feed_leads_from_old_to_new(stays, spark):
    rows, table = stays
    changed = [r if i % 5 else (*r[:4], "CA" if i % 2 else r[4], *r[5:]) for i, r in enumerate(rows[20:])]
    new = spark.createDataFrame([*changed, changed[0], (900, None, None, None, None, None, None)], SCHEMA)
    feed = history.change_feed(table.union(table), new).collect()
    result = {r[0]: r for r in rows}
    for change, *row in feed:
        assert (change == "insert") == (row[0] not in result)
        assert change == "insert" or change == "delete" or tuple(row) != result[row[0]]
        result[row[0]] = tuple(row)
        if change == "delete":
            del result[row[0]]
    assert set(result.values()) == {tuple(r) for r in new.collect()}
    assert history.change_feed(table, table).count() == 0


def test_types_are_found_from_all_values(spark):
    columns = {
        "i": ["1", "-2147483648", None], "b": ["1", "2147483648", ""], "d": ["1", "1.5e3", "-.5"], "x": ["12", "9", "n/a"],
        "day": ["2016-02-29", None, "1999-12-31"], "no": ["2015-02-29", "2015-02-28", None], "big": ["9" * 19, "1", "2"],
        "empty": [None, "", None], "a.b": ["0x1", "1", "1"], "pad": [" 1", "1", "1"], "nan": ["NaN", "1", "2"],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns)).repartition(3)
    found = {f.name: f.dataType.simpleString() for f in csv.infer_schema(table)}
    assert found == {"i": "int", "b": "bigint", "d": "double", "x": "string", "day": "date", "no": "string", "big": "double",
                     "empty": "string", "a.b": "string", "pad": "string", "nan": "string"}


def test_conversion_report_sets_records_aside(spark, scratch):
    names = ("i94yr", "i94mon", "i94cit", "i94res", "i94visa", "i94mode", "i94bir", "arrdate", "depdate")
    values = [2016.0, 1.0, 1.0, None, 1.0, 1.0, -1.0, 20000.0, None]
    odd = {"i94bir": [3e10, float("nan"), 30.5], "arrdate": [4e6, float("-inf"), -0.5]}
    rows = [values] + [[v if n == name else x for n, x in zip(names, values)] for name, vs in odd.items() for v in vs]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).selectExpr("*", "'kept' as occup")
    got = {r[0]: tuple(r)[1:] for r in validation.conversion_report(raw, f"{scratch}/aside").collect()}
    assert got["i94bir"] == (7, 1, 1, 1) and got["arrdate"] == (7, 0, 2, 1) and got["depdate"] == (0, 0, 0, 0)
    aside = spark.read.parquet(f"{scratch}/aside")
    assert aside.columns == raw.columns and aside.count() == 6


def test_keys_and_links(spark):
    fact = [(1, 1, None, "NY", day(1), None), (1, 2, 9, "ny", day(2), day(2)), (None, 9, 9, None, day(3), day(1))]
    one = lambda name, values: spark.createDataFrame([(v,) for v in values], name)
    tables = {
        "arrivals": spark.createDataFrame(fact, "cicid long, i94res int, i94cit int, i94addr string, arrdate date, depdate date"),
        "dates": one("date date", [day(1), day(2)]), "weather": one("country_code long", [1, 2]),
        "states": one("state_code string", ["NY", None]), "airports": one("ident string", []),
    }
    got = {tuple(r)[:3]: tuple(r)[3:] for r in validation.key_check(tables).collect()}
    assert len(got) == 10
    assert got["key", "arrivals", "cicid"] == (3, 2, False) and got["key", "states", "state_code"] == (2, 1, False)
    assert got["key", "airports", "ident"] == (0, 0, True) and got["link", "arrivals", "i94cit"] == (2, 2, False)
    assert got["link", "arrivals", "i94addr"] == (2, 1, False) and got["link", "arrivals", "arrdate"] == (3, 1, False)


def test_alias_candidates_share_words(spark):
    weather = spark.createDataFrame([("Talo Brisse",), ("Côte D'Elvarre",), ("Known",), ("...",)], "Country string")
    codes = [(1, "TALO-BRISSE"), (2, "ELVARRE COAST"), (3, "KNOWN"), (4, "COTE D IVY"), (5, "TALO")]
    got = validation.country_alias_candidates(weather, spark.createDataFrame(codes, "Code long, I94CTRY string"))
    assert {(r.country, r.country_code): r.score for r in got.collect()} == {
        ("TALO BRISSE", 1): 1.0, ("TALO BRISSE", 5): 1.0, ("CÔTE D'ELVARRE", 2): 0.5,
    }
