"""Analytic queries on a few hand-made arrivals, with results worked out by hand.

The rows are made up: they hold NULLs, ties, a repeated row, a month without arrivals, a turn of
the year and a traveller who leaves before arriving.
"""

from __future__ import annotations

import datetime

import pytest

from landfall.plans import analytics, validation
from landfall.schemas import FACT_SCHEMA
from tests.support import assert_same_rows


def day(text: str | None):
    return text and datetime.date.fromisoformat(text)


def arrival(port, month, arrived, departed, res, mode, age, airline, visa, gender, state, cit=1):
    year, mon = map(int, month.split("-"))
    return (7, year, mon, cit, res, port, 2, mode, age, day(arrived), day(departed), airline, "1", visa, gender, state)


ROWS = [
    arrival("NYC", "2015-12", "2015-12-31", "2015-12-31", 10, 1, 17, "AA", "B1", "F", "NY"),
    arrival("NYC", "2016-01", "2016-01-01", "2016-01-04", 10, 1, 18, "AA", "B1", "M", "ny"),
    arrival("NYC", "2016-01", "2016-01-01", "2016-01-04", 10, 1, 18, "AA", "B1", "M", "ny"),
    arrival("NYC", "2016-01", "2016-01-08", None, 20, 9, 55, "BA", "B2", "f", None),
    arrival("NYC", "2016-03", "2016-03-01", "2016-02-28", 20, 7, -1, "BA", "B2", None, "99", cit=None),
    arrival("SEA", "2016-01", "2016-01-02", "2016-01-12", 30, 2, 35, None, "B2", None, "WA", cit=30),
    arrival("SEA", "2016-01", "2016-01-03", None, 40, 3, None, None, "B2", "X", "WA", cit=30),
]

EXPECTED = {
    "open_departures_by_month": [(2015, 12, 1, 0, 0.0), (2016, 1, 5, 2, 0.4), (2016, 3, 1, 0, 0.0)],
    "arrivals_by_mode_month": [
        (2015, 12, "air", 1), (2016, 1, "air", 2), (2016, 1, "not reported", 1), (2016, 1, "sea", 1),
        (2016, 1, "land", 1), (2016, 3, "unknown", 1),
    ],
    "gender_share_by_country": [
        (10, 3, 1, 2, 0, 0, 1 / 3), (20, 2, 0, 0, 1, 1, None), (30, 1, 0, 0, 0, 1, None), (40, 1, 0, 0, 1, 0, None),
    ],
    "age_bands_by_port": [
        ("NYC", "0-17", 1), ("NYC", "18-34", 2), ("NYC", "55+", 1), ("NYC", "unknown", 1),
        ("SEA", "35-54", 1), ("SEA", "unknown", 1),
    ],
    "daily_port_running_total": [
        ("NYC", day("2015-12-31"), 1, 1), ("NYC", day("2016-01-01"), 2, 2), ("NYC", day("2016-01-08"), 1, 3),
        ("NYC", day("2016-03-01"), 1, 1), ("SEA", day("2016-01-02"), 1, 1), ("SEA", day("2016-01-03"), 1, 2),
    ],
    "airline_share_by_port": [("NYC", "AA", 3, 5, 0.6)],
    "port_month_over_month": [
        ("NYC", 2015, 12, 1, None, None), ("NYC", 2016, 1, 3, 1, 2), ("NYC", 2016, 3, 1, None, None),
        ("SEA", 2016, 1, 2, None, None),
    ],
    "visa_mix_by_port": [("NYC", "B1", 3, 5, 0.6), ("NYC", "B2", 2, 5, 0.4), ("SEA", "B2", 2, 2, 1.0)],
    "top_residences_by_port": [("NYC", 10, 3, 1), ("NYC", 20, 2, 2), ("SEA", 30, 1, 1), ("SEA", 40, 1, 1)],
    "stay_length_by_visa": [("B1", 3, 3.0, 2.0, 3), ("B2", 1, 10.0, 10.0, 10)],
    # Thursday 2015-12-31; Fridays 2016-01-01 and 08; Tuesday 2016-03-01; Saturday and Sunday in SEA.
    "port_peak_times": [("NYC", 6, 3, 5), ("SEA", 7, 1, 2), ("SEA", 1, 1, 2)],
}


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(ROWS, FACT_SCHEMA)


@pytest.mark.parametrize("query", EXPECTED)
def test_hand_made_arrivals(fact, query):
    assert_same_rows(map(tuple, getattr(analytics, query)(fact).collect()), EXPECTED[query], query)


def test_unknown_codes(spark, fact):
    countries = spark.createDataFrame([(1, "A"), (10, "INVALID: B"), (30, "C")], "Code long, I94CTRY string")
    states = spark.createDataFrame([("NY", "New York"), ("99", "All other")], "Code string, State string")
    assert_same_rows(
        map(tuple, validation.unknown_country_codes(fact, countries).collect()), [("i94res", 20, 2), ("i94res", 40, 1)]
    )
    assert_same_rows(map(tuple, validation.unknown_state_codes(fact, states).collect()), [("ny", 2), ("WA", 2)])
