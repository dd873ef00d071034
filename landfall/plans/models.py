"""Models over the arrivals: overstay risk of open arrivals and next month's arrivals per port."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.casts import whole_number
from landfall.functions.dates import mmddyyyy_date, sas_date

_log = logging.getLogger(__name__)

_CATEGORIES = ("visatype", "gender", "i94port", "mode", "visa")
_NUMBERS = ("planned_stay", "age", "age_missing", "arrival_month")


def overstay_rows(raw: DataFrame) -> DataFrame:
    """One row per record id with an admitted-until date: features and, once departed, a label.

    ``label`` is 1.0 when the departure is later than the admitted-until date, 0.0 when it is
    not, and NULL while the traveller has not departed (an open arrival).
    """
    rows = raw.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        "i94port", "visatype",
        F.coalesce(F.col("gender"), F.lit("?")).alias("gender"),
        F.coalesce(whole_number("i94mode").cast("string"), F.lit("?")).alias("mode"),
        F.coalesce(whole_number("i94visa").cast("string"), F.lit("?")).alias("visa"),
        whole_number("i94bir").alias("_age"),
        sas_date("arrdate").alias("arrival"),
        sas_date("depdate").alias("departure"),
        mmddyyyy_date("dtaddto").alias("admitted_until"),
    ).filter(F.col("admitted_until").isNotNull() & F.col("arrival").isNotNull())
    age_ok = F.col("_age").between(0, 120)
    return rows.dropDuplicates(["cicid"]).select(
        "cicid", "i94port", "visatype", "gender", "mode", "visa", "admitted_until",
        F.datediff("admitted_until", "arrival").cast("double").alias("planned_stay"),
        F.when(age_ok, F.col("_age")).otherwise(0).cast("double").alias("age"),
        F.when(age_ok, 0.0).otherwise(1.0).alias("age_missing"),
        F.month("arrival").cast("double").alias("arrival_month"),
        F.when(F.col("departure").isNotNull(),
               (F.col("departure") > F.col("admitted_until")).cast("double")).alias("label"),
    )


def overstay_pipeline() -> Pipeline:
    """Indexed and one-hot encoded categories plus numeric features into a logistic regression."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in _CATEGORIES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in _CATEGORIES], outputCols=[f"{c}_oh" for c in _CATEGORIES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in _CATEGORIES] + list(_NUMBERS), outputCol="features"
    )
    model = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _held_out(rows: DataFrame, share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of the record id: about 1/``share`` of the ids are held out."""
    bucket = F.pmod(F.xxhash64("cicid"), F.lit(share))
    return rows.filter(bucket != 0), rows.filter(bucket == 0)


def train_overstay_model(rows: DataFrame, model_path: str) -> tuple[PipelineModel, float]:
    """Fit on departed travellers, holding out a fifth of them, and save the model to
    ``model_path``; returns the saved model as loaded back and its area under the ROC curve on
    the held-out part.

    Scoring uses the loaded model: it carries no training summary, which would tie the model's
    tasks to the session that trained it.
    """
    labelled = rows.filter(F.col("label").isNotNull())
    train, test = _held_out(labelled)
    overstay_pipeline().fit(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    _log.info("overstay model: held-out area under ROC %.4f", auc)
    return model, auc


def score_open_arrivals(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Overstay probability of every open arrival (no departure yet)."""
    scored = model.transform(rows.filter(F.col("label").isNull()))
    return scored.select(
        "cicid", "i94port", "visatype", "admitted_until",
        vector_to_array("probability")[1].alias("overstay_risk"),
    )


def monthly_port_series(fact: DataFrame) -> DataFrame:
    """Arrivals per port and extract month, with months without arrivals filled as 0.

    Each port's series runs from its first month to the last month of the whole fact; the
    months are generated per port with ``sequence``, not by pairing every port with every month.
    """
    idx = F.col("i94yr").cast("bigint") * 12 + F.col("i94mon") - 1
    counts = fact.groupBy("i94port", idx.alias("t")).agg(F.count(F.lit(1)).alias("arrivals"))
    last_t = counts.agg(F.max("t")).first()[0]
    if last_t is None:
        return counts
    spans = counts.groupBy("i94port").agg(F.min("t").alias("first_t"))
    grid = spans.select(
        "i94port", F.explode(F.sequence("first_t", F.lit(last_t))).alias("t")
    )
    return grid.join(counts, ["i94port", "t"], "left").select(
        "i94port", "t", F.coalesce("arrivals", F.lit(0).cast("bigint")).alias("arrivals")
    )


def port_arrival_forecast(fact: DataFrame, window: int | None = None, method: str = "mean") -> DataFrame:
    """Next month's arrivals per port from its monthly history (empty months count as 0).

    All months count, or the last ``window`` ones if the caller wants recent months only.

    ``method="mean"`` (the default) forecasts the mean of those months; on the monthly history it
    beats both the last month's count and a straight-line trend when the next month is held out.
    ``method="trend"`` extends the least-squares line through them by one month, floored at 0,
    for ports that grow or shrink steadily; with a single month of history it is that month's
    count.
    """
    if method not in ("mean", "trend"):
        raise ValueError("method must be 'mean' or 'trend'")
    recent = monthly_port_series(fact)
    if window is not None:
        recent = recent.withColumn(
            "_last", F.max("t").over(Window.partitionBy("i94port"))
        ).filter(F.col("t") > F.col("_last") - window)
    t = F.col("t").cast("double")
    y = F.col("arrivals").cast("double")
    fit = recent.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.max("t").alias("last_t"),
        F.regr_slope(y, t).alias("slope"),
        F.regr_intercept(y, t).alias("intercept"),
        F.avg(y).alias("level"),
        F.max_by("arrivals", "t").alias("last_arrivals"),
    )
    next_t = F.col("last_t") + 1
    if method == "mean":
        forecast = F.col("level")
    else:
        line = F.col("intercept") + F.col("slope") * next_t.cast("double")
        forecast = F.when(F.col("months_used") >= 2, F.greatest(line, F.lit(0.0))).otherwise(
            F.col("last_arrivals").cast("double")
        )
    return fit.select(
        "i94port",
        (F.floor(next_t / 12)).cast("int").alias("forecast_year"),
        (next_t % 12 + 1).cast("int").alias("forecast_month"),
        forecast.alias("forecast_arrivals"),
        "months_used",
        "last_arrivals",
    )
