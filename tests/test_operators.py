"""Hand-sized cases for the column functions, operators and table builds.

All rows here are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.casts import whole_number
from landfall.functions.dates import date_parts, mmddyyyy_date, sas_date, sas_date_text
from landfall.operators import aggregates, project
from landfall.plans import analytics, dimensions, validation
from landfall.plans.fact import merge_by_key, read_staged_fact, stage_fact
from landfall.sinks.parquet import write_partitioned
from landfall.sources import csv
from tests.support import assert_same_rows


def test_sas_days_decode_to_dates_and_parts(spark):
    days = [(-1.0,), (0.0,), (20513.0,), (20545.0,), (20546.0,), (20547.0,), (None,)]
    df = spark.createDataFrame(days, "d double")
    got = df.select(sas_date_text("d"), *date_parts(sas_date("d")).values()).collect()
    text = [r[0] for r in got]
    assert text == ["1959-12-31", "1960-01-01", "2016-02-29", "2016-04-01", "2016-04-02",
                    "2016-04-03", None]
    # dayofweek (Sunday = 1) and dayofyear
    assert [(r[4], r[5]) for r in got] == [(5, 365), (6, 1), (2, 60), (6, 92), (7, 93), (1, 94),
                                           (None, None)]


def test_day_counts_outside_years_1_to_9999_are_null(spark):
    df = spark.createDataFrame([(2.0e9,), (-2.1e9,), (2936549.0,), (2936550.0,), (-715509.0,),
                                (-715510.0,)], "d double")
    got = [r[0] for r in df.select(sas_date("d")).collect()]
    assert got == [None, None, dt.date(9999, 12, 31), None, dt.date(1, 1, 1), None]


def test_whole_numbers_truncate_and_reject_bad_values(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (float("nan"),), (3e10,), (-1.0,), (None,),
                                (2147483647.9,), (-2147483648.9,), (float("inf"),)], "x double")
    got = [r[0] for r in df.select(whole_number("x")).collect()]
    assert got == [2, -2, None, None, -1, None, 2147483647, -2147483648, None]
    cast = project.cast_columns(df, {"x": "int"})
    assert cast.dtypes == [("x", "int")] and [r[0] for r in cast.collect()] == got


def test_whole_number_equals_matches_the_cast(spark):
    from landfall.functions.casts import whole_number_equals

    values = [-3.5, -2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.99, 2.0, 7.0, 7.9, 8.0,
              float("nan"), float("inf"), None, 3e10]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for target in (-2, -1, 0, 1, 7):
        got = df.select(whole_number_equals("x", target).alias("a"),
                        (whole_number("x") == target).alias("b")).collect()
        assert all(bool(a) == bool(b) for a, b in got), target


def test_month_reload_filter_reaches_the_scan(spark, sf0001):
    from landfall.functions.casts import whole_number_equals
    from landfall.sources.tables import read_table

    raw = read_table(spark, sf0001, "arrival_records")
    df = raw.filter(whole_number_equals("i94yr", 2016) & whole_number_equals("i94mon", 7))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain("formatted")
    pushed = [line for line in plan.getvalue().splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(i94mon,7.0)" in pushed[0]
    assert "LessThan(i94yr,2017.0)" in pushed[0]


def test_admitted_until_text(spark):
    df = spark.createDataFrame([("02292016",), ("02302016",), ("D/S",), ("1234567",), (None,),
                                ("123456789",), ("07172016",)], "t string")
    got = [r[0] for r in df.select(mmddyyyy_date("t")).collect()]
    assert got == [dt.date(2016, 2, 29), None, None, None, None, None, dt.date(2016, 7, 17)]


def test_union_all_keeps_duplicates_and_null(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    b = spark.createDataFrame([(2,), (None,), (None,)], "v int")
    got = aggregates.union_all(aggregates.distinct_values(a, "v"), aggregates.distinct_values(b, "v"))
    assert sorted(got.collect(), key=lambda r: (r[0] is None, r[0])) == [(1,), (2,), (2,), (None,)]


def test_dates_dimension_unique_and_without_null(spark):
    d1, d2 = dt.date(2016, 4, 1), dt.date(2016, 4, 2)
    fact = spark.createDataFrame([(d1, d2), (d2, None)], "arrdate date, depdate date")
    got = dimensions.dates_dimension(fact).orderBy("date").collect()
    assert [r["date"] for r in got] == [d1, d2]


def test_first_pair_comes_from_one_row(spark):
    df = spark.createDataFrame(
        [("X", 10.0, "5N", "9W"), ("X", None, "7N", "1W"), ("X", 20.0, "7N", "1W")],
        "k string, t double, lat string, lon string",
    )
    got = aggregates.avg_with_first_pair(df, "k", "t", ("lat", "lon")).collect()
    assert [tuple(r) for r in got] == [("X", 15.0, "5N", "9W")]


def _temps(spark, rows):
    return spark.createDataFrame(
        rows, "dt string, AverageTemperature double, AverageTemperatureUncertainty double, "
        "City string, Country string, Latitude string, Longitude string",
    )


def test_weather_merges_aliased_spellings(spark):
    temps = _temps(spark, [
        ("2013-01-01", 20.0, 0.1, "A", "Zantria (Republic Of The)", "1N", "1E"),
        ("2013-02-01", 30.0, 0.1, "B", "Zantria", "2N", "2E"),
        ("2012-02-01", 90.0, 0.1, "B", "Zantria", "0N", "0E"),
        ("2013-03-01", None, 0.1, "C", "Marquand", "3N", "3E"),
        ("2013-03-01", 5.0, 0.1, "D", "Côte D'Elvarre", "4N", "4E"),
    ])
    lookup = spark.createDataFrame(
        [(1, "ZANTRIA"), (2, "MARQUAND, PRC"), (3, "ELVARRE COAST"), (4, "NOWHERE"),
         (5, "INVALID: OSTMARK"), (6, "INVALID: OSTMARK")], "Code long, I94CTRY string"
    )
    got = {r["country_code"]: r for r in dimensions.weather_dimension(temps, lookup).collect()}
    assert len(got) == 6
    assert (got[1]["country"], got[1]["temperature"], got[1]["latitude"]) == ("ZANTRIA", 25.0, "1N")
    assert (got[2]["country"], got[2]["temperature"], got[2]["latitude"]) == ("MARQUAND", None, "3N")
    assert got[3]["temperature"] == 5.0
    assert got[4]["temperature"] is None and got[4]["latitude"] is None
    assert got[5]["country"] == got[6]["country"] == "OSTMARK"


def _demographics(spark, rows):
    return spark.createDataFrame(rows, (
        "city_name string, state_name string, median_age double, male_population int, "
        "female_population int, total_population int, number_of_veterans int, foreign_born int, "
        "average_household_size double, state_code string, race string, race_count int"
    ))


def test_states_count_each_city_once(spark):
    demo = _demographics(spark, [
        ("Ada", "Alpha", 30.0, 400, 600, 1000, 1, 1, 2.0, "AA", "Asian", 100),
        ("Ada", "Alpha", 30.0, 400, 600, 1000, 1, 1, 2.0, "AA", "White", 700),
        ("Bo", "Alpha", 40.0, None, None, 500, 1, 1, 2.0, "AA", "White", 300),
    ])
    by_city = dimensions.states_dimension(demo).collect()[0]
    assert by_city["total_population"] == 1500 and by_city["median_age"] == 35.0
    assert by_city["male_population"] == 400 and by_city["white"] == 1000 and by_city["asian"] == 100
    assert by_city["american_indian_and_alaska_native"] is None
    assert by_city["black_or_african_american"] is None and by_city["hispanic_or_latino"] is None
    raw_rows = dimensions.states_dimension(demo, by_city=False).collect()[0]
    assert raw_rows["total_population"] == 2500


def test_race_cells_skip_empty(spark):
    demo = _demographics(spark, [
        ("Ada", "Alpha", 30.0, 1, 1, 10, 1, 1, 2.0, "AA", "Asian", 0),
        ("Ada", "Alpha", 30.0, 1, 1, 10, 1, 1, 2.0, "AA", "White", 7),
    ])
    cells = analytics.race_count_by_state(dimensions.states_dimension(demo)).collect()
    assert sorted((r["race"], r["population"]) for r in cells) == [("Asian", 0), ("White", 7)]
    shares = analytics.race_share_by_state(dimensions.states_dimension(demo)).collect()
    assert sorted((r["race"], r["share"]) for r in shares) == [("Asian", 0.0), ("White", 1.0)]


def _fact(spark, rows):
    return spark.createDataFrame(rows, (
        "cicid long, i94yr int, i94mon int, i94cit int, i94res int, i94port string, "
        "i94visa int, i94mode int, i94bir int, arrdate date, depdate date, airline string, "
        "fltno string, visatype string, gender string, i94addr string"
    ))


def _row(cicid, port="AAA", month=4, bir=30, arr=dt.date(2016, 4, 2), dep=None, res=100):
    return (cicid, 2016, month, res, res, port, 2, 1, bir, arr, dep, "XX", "001", "B2", "F", "CA")


def test_busiest_port_keeps_ties(spark):
    fact = _fact(spark, [_row(1, "AAA"), _row(2, "BBB"), _row(3, "CCC", month=5)])
    got = analytics.busiest_port_by_month(fact).collect()
    assert sorted((r["i94mon"], r["i94port"], r["port_rank"]) for r in got) == [
        (4, "AAA", 1), (4, "BBB", 1), (5, "CCC", 1)]


def test_exact_median_of_even_count(spark):
    fact = _fact(spark, [_row(i, bir=b) for i, b in enumerate([1, 2, 3, 10, None])])
    weather = spark.createDataFrame([(100, "X", 1.0, "1N", "1E")], (
        "country_code long, country string, temperature double, latitude string, longitude string"))
    got = analytics.median_age_by_country(fact, weather).collect()
    assert [(r["travellers"], r["median_age"], r["country"]) for r in got] == [(4, 2.5, "X")]


def test_late_and_backwards_records(spark):
    fact = _fact(spark, [
        _row(1, arr=dt.date(2016, 3, 31)),
        _row(1, arr=dt.date(2016, 3, 31)),
        _row(2, arr=dt.date(2016, 4, 1), dep=dt.date(2016, 4, 1)),
        _row(3, arr=dt.date(2016, 4, 5), dep=dt.date(2016, 4, 2)),
    ])
    late = validation.late_arrival_records(fact).collect()
    assert [(r["cicid"], r["days_early"]) for r in late] == [(1, 1)]
    back = validation.departure_before_arrival(fact).collect()
    assert [(r["cicid"], r["days"]) for r in back] == [(3, -3)]


def test_merge_replaces_and_is_idempotent(spark):
    first = _fact(spark, [_row(1, "AAA"), _row(2, "BBB")])
    second = _fact(spark, [_row(2, "ZZZ"), _row(2, "ZZZ"), _row(3, "CCC")])
    merged = merge_by_key(first, second)
    expected = [_row(1, "AAA"), _row(2, "ZZZ"), _row(3, "CCC")]
    assert_same_rows(merged.collect(), expected, "merge")
    assert_same_rows(merge_by_key(merged, second).collect(), expected, "merge again")


def test_partitioned_write_replaces_all_or_present_months(spark, scratch):
    april, may = _fact(spark, [_row(1, month=4)]), _fact(spark, [_row(2, month=5)])
    static, dynamic = f"{scratch}/static", f"{scratch}/dynamic"
    for path, mode in ((static, "all"), (dynamic, "present")):
        stage_fact(april.unionByName(may), path)
        stage_fact(_fact(spark, [_row(3, month=5)]), path, replace=mode)
    assert sorted(r["cicid"] for r in read_staged_fact(spark, static).collect()) == [3]
    assert sorted(r["cicid"] for r in read_staged_fact(spark, dynamic).collect()) == [1, 3]
    assert [r["cicid"] for r in read_staged_fact(spark, dynamic, 2016, 4).collect()] == [1]
    with pytest.raises(ValueError):
        write_partitioned(april, f"{scratch}/x", ["i94mon"], replace="some")


def test_profile_counts_nan_as_a_value(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (float("nan"), "a "), (float("nan"), None), (None, "A"), (-0.0, "a")],
        "x double, s string",
    )
    got = {r[0]: (r[1], r[2]) for r in validation.column_profile(df).collect()}
    assert got == {"x": (1, 3), "s": (1, 3)}


def test_csv_empty_field_is_null_and_na_is_text(spark, scratch):
    path = f"{scratch}/t.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b,c\n,"x, y",NA\n"q ""r""",,NA\n')
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    rows = csv.scan_csv(spark, path, schema).collect()
    assert [tuple(r) for r in rows] == [(None, "x, y", "NA"), ('q "r"', None, "NA")]


def test_permissive_csv_flags_bad_lines(spark, scratch):
    path = f"{scratch}/p.csv"
    with open(path, "w") as fh:
        fh.write("a,b\n1,2\nx,3\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    quarantine = f"{scratch}/q"
    rows = csv.scan_csv_permissive(spark, path, schema, quarantine).collect()
    assert [tuple(r) for r in rows] == [(1, 2, False), (None, 3, True)]
    assert [r["line"] for r in spark.read.json(quarantine).collect()] == ["x,3"]


def test_csv_binds_by_header_name(spark, scratch):
    path = f"{scratch}/o.csv"
    with open(path, "w") as fh:
        fh.write("b,a\n2,1\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    assert [tuple(r) for r in csv.scan_csv(spark, path, schema).collect()] == [(1, 2)]
    with pytest.raises(ValueError):
        csv.scan_csv(spark, path, T.StructType([T.StructField("z", T.IntegerType())]))


def test_snake_case_names():
    assert csv.snake_case("Foreign-born") == "foreign_born"
    assert csv.snake_case("Average Household Size") == "average_household_size"


def test_column_functions_stay_in_codegen(spark, sf0001):
    from landfall import jobs

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.fact(spark, sf0001).explain("codegen")
    plan = out.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan


def test_correlation_is_null_without_spread(spark):
    weather = spark.createDataFrame(
        [(100, "X", 10.0, "1N", "1E"), (200, "Y", 10.0, "2N", "2E"), (300, "Z", None, "3N", "3E")],
        "country_code long, country string, temperature double, latitude string, longitude string",
    )
    one = _fact(spark, [_row(1, res=100)])
    got = analytics.climate_arrivals_correlation(one, weather).first()
    assert (got["countries"], got["correlation"], got["weighted_mean_temperature"]) == (1, None, 10.0)
    flat = _fact(spark, [_row(1, res=100), _row(2, res=200), _row(3, res=200), _row(4, res=300)])
    got = analytics.climate_arrivals_correlation(flat, weather).first()
    assert (got["countries"], got["correlation"], got["weighted_mean_temperature"]) == (2, None, 10.0)
    none = _fact(spark, [_row(1, res=300)])
    got = analytics.climate_arrivals_correlation(none, weather).first()
    assert (got["countries"], got["correlation"], got["weighted_mean_temperature"]) == (0, None, None)


def test_busiest_port_one_month_and_other_age_and_country(spark):
    fact = _fact(spark, [_row(1, "AAA", bir=20), _row(2, "AAA", month=5, bir=40),
                         _row(3, "BBB", month=5, bir=30)])
    got = analytics.busiest_port_by_month(fact, month=5).collect()
    assert sorted((r["i94port"], r["port_rank"]) for r in got) == [("AAA", 1), ("BBB", 1)]
    weather = spark.createDataFrame([(100, "X", 1.0, "1N", "1E")], (
        "country_code long, country string, temperature double, latitude string, longitude string"))
    older = analytics.median_age_by_country(fact, weather, age=F.col("i94bir") + 10)
    assert [r["median_age"] for r in older.collect()] == [40.0]
    by_cit = analytics.arrivals_by_climate(fact, weather, country="i94cit").collect()
    assert [(r["band"], r["countries"], r["arrivals"]) for r in by_cit] == [("cold", 1, 3)]


def test_global_positions_follow_the_order(spark):
    from landfall.operators.ordering import with_global_index

    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k"), F.col("id"))
    got = with_global_index(df, ["k"], "pos", partitions=6).select("k", "pos").collect()
    assert sorted((r["pos"], r["k"]) for r in got) == [(i, i) for i in range(500)]


def test_top_k_keeps_ties_beyond_k(spark):
    from landfall.operators.ranking import top_with_ties

    df = spark.createDataFrame(
        [("g", "a", 5), ("g", "b", 4), ("g", "c", 4), ("g", "d", 1), ("h", "e", 2)],
        "grp string, item string, n int",
    )
    got = top_with_ties(df, ["grp"], "n", k=2, rank_name="r").collect()
    assert sorted((r["grp"], r["item"], r["r"]) for r in got) == [
        ("g", "a", 1), ("g", "b", 2), ("g", "c", 2), ("h", "e", 1)]


def test_broadcast_only_within_the_bound(spark):
    from landfall.operators.joins import broadcast_within, lookup_join

    fact = spark.range(100).select((F.col("id") % 3).alias("k"))
    dim = spark.createDataFrame([(0, "zero"), (1, "one")], "k long, name string")
    assert broadcast_within(dim, rows_at_most=10**9, max_rows=10) is dim
    joined = lookup_join(fact, dim, "k", rows_at_most=2)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        joined.explain()
    assert "BroadcastHashJoin" in out.getvalue()
    assert joined.count() == 100 and joined.filter("name IS NULL").count() == 33
