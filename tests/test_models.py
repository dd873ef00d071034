"""Models: held-out accuracy of the overstay model; exact forecasts on straight-line series."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from landfall import jobs
from landfall.plans import models


def test_overstay_model_beats_chance_on_held_out(spark, sf001, scratch):
    rows = models.overstay_rows(jobs.read_table(spark, sf001, "arrival_records")).checkpoint()
    model, auc = models.train_overstay_model(rows, f"{scratch}/model")
    assert auc > 0.6
    scored = models.score_open_arrivals(model, rows)
    open_ids = rows.filter("label IS NULL").count()
    assert scored.count() == open_ids
    assert scored.filter((F.col("overstay_risk") < 0) | (F.col("overstay_risk") > 1)).count() == 0


def _fact(spark, counts):
    """Made-up fact rows with the given arrivals per (port, year, month)."""
    rows = []
    cicid = 0
    for (port, year, month), n in counts.items():
        for _ in range(n):
            cicid += 1
            rows.append((cicid, year, month, port, datetime.date(year, month, 1)))
    return spark.createDataFrame(rows, "cicid long, i94yr int, i94mon int, i94port string, arrdate date")


def test_forecast_extends_a_straight_line(spark):
    counts = {("AAA", 2016, m): 10 * m for m in range(1, 13)}
    counts.update({("BBB", 2016, m): 50 for m in range(3, 13)})
    counts.update({("CCC", 2016, 12): 7})
    counts.update({("DDD", 2016, m): 3 for m in (1, 12)})  # ten empty months between
    got = {
        r["i94port"]: r
        for r in models.port_arrival_forecast(_fact(spark, counts), method="trend").collect()
    }
    assert set(got) == {"AAA", "BBB", "CCC", "DDD"}
    assert (got["AAA"]["forecast_year"], got["AAA"]["forecast_month"]) == (2017, 1)
    assert abs(got["AAA"]["forecast_arrivals"] - 130) < 1e-6
    assert abs(got["BBB"]["forecast_arrivals"] - 50) < 1e-6
    assert got["CCC"]["forecast_arrivals"] == 7 and got["CCC"]["months_used"] == 1
    assert got["DDD"]["months_used"] == 12


def test_forecast_job_one_row_per_port(spark, sf001):
    out = jobs.port_arrival_forecast(spark, sf001)
    ports = jobs.fact(spark, sf001).select("i94port").distinct().count()
    assert out.count() == ports == out.select("i94port").distinct().count()
    assert out.filter("forecast_arrivals < 0").count() == 0


def test_mean_forecast_of_recent_months(spark):
    counts = {("AAA", 2016, m): 10 * m for m in range(1, 13)}
    got = models.port_arrival_forecast(_fact(spark, counts), window=3).collect()[0]
    assert got["forecast_arrivals"] == 110.0 and got["months_used"] == 3


def test_held_out_month_beats_the_last_count(spark, sf001):
    fact = jobs.fact(spark, sf001)
    forecast = models.port_arrival_forecast(fact.filter("i94mon <= 11"))
    actual = fact.filter("i94mon = 12").groupBy("i94port").agg(F.count(F.lit(1)).alias("actual"))
    scored = forecast.join(actual, "i94port", "left").fillna(0, ["actual"])
    errors = scored.agg(
        F.avg(F.abs(F.col("forecast_arrivals") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("last_arrivals") - F.col("actual"))).alias("naive"),
    ).first()
    assert errors["model"] < errors["naive"]
