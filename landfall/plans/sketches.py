"""Approximate summaries and repeatable sampling of the arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.casts import whole_number
from landfall.operators.joins import checked_broadcast


def approx_distinct_admissions_by_country(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct admission numbers per residence code (HyperLogLog++).

    Each group keeps a fixed-size register array, however many rows or distinct values it has,
    and partial arrays merge across tasks; ``rsd`` 0.01 gives about 1% standard error.
    """
    return raw.groupBy(whole_number("i94res").alias("country_code")).agg(
        F.approx_count_distinct("admnum", rsd).alias("distinct_admissions")
    )


def approx_age_quantiles_by_port(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact traveller count and approximate median and 90th-percentile age per port.

    The quantile summary per port has bounded size; its rank error is at most 1/``accuracy`` of
    the port's travellers.
    """
    q = F.percentile_approx("i94bir", [0.5, 0.9], accuracy)
    return (
        fact.filter(F.col("i94bir").isNotNull())
        .groupBy("i94port")
        .agg(F.count(F.lit(1)).alias("travellers"), q.alias("_q"))
        .select(
            "i94port", "travellers",
            F.col("_q")[0].cast("int").alias("age_p50"),
            F.col("_q")[1].cast("int").alias("age_p90"),
        )
    )


def approx_top_ports(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest ports with their arrival counts.

    Ports are few, so the counts are exact: each task sends one partial count per port, which is
    cheaper than a frequency sketch and has no error. The top ``k`` is taken per task and then
    merged, with ties broken by port code so that exactly ``k`` rows come back.
    """
    counts = fact.groupBy("i94port").agg(F.count(F.lit(1)).alias("est_arrivals"))
    return counts.orderBy(F.col("est_arrivals").desc(), F.col("i94port")).limit(k)


def _uniform(seed: int, ids: Sequence[Column]) -> Column:
    """A repeatable number in [0, 1) from a hash of ``seed`` and the row identity ``ids``."""
    h = F.xxhash64(F.lit(seed), *ids)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def stratified_sample(
    df: DataFrame,
    strata: str,
    fraction: float | dict = 0.01,
    seed: int = 42,
    row_id: Sequence[str] = (),
    draws: int = 8,
) -> DataFrame:
    """Keep about ``fraction`` (or ``fraction[stratum]``) of the rows of every stratum.

    A draw keeps each row with that probability, by a hash of the seed and the row's identity
    ``row_id`` (columns that tell rows apart, e.g. file and row position). So it does not depend on
    how rows are partitioned: the same seed and input give the same rows. One draw may miss a
    stratum's share by chance, so one aggregate counts what ``draws`` independent draws keep, and
    each stratum uses its first draw within 4 standard deviations (4 √(fraction · rows) + 1), or
    the nearest one if none is. Rows with a NULL stratum are a stratum of their own.
    """
    if isinstance(fraction, dict):
        rates = F.create_map(*[x for k, v in fraction.items() for x in (F.lit(k), F.lit(float(v)))])
        rate = F.coalesce(F.try_element_at(rates, F.col(strata)), F.lit(0.0))
    else:
        rate = F.lit(float(fraction))
    ids = [F.col(c) for c in row_id] or [F.col(c) for c in df.columns]
    counts = df.groupBy(F.col(strata).alias("_stratum")).agg(
        (F.count(F.lit(1)) * F.first(rate)).alias("_expected"),
        *(F.count_if(_uniform(seed, [F.lit(i), *ids]) < rate).alias(f"_kept_{i}") for i in range(draws)),
    )
    allowed = 4 * F.sqrt("_expected") + 1
    misses = [
        F.struct(F.greatest(F.abs(F.col(f"_kept_{i}") - F.col("_expected")) - allowed, F.lit(0.0)), F.lit(i).alias("draw"))
        for i in range(draws)
    ]
    chosen = checked_broadcast(counts.select("_stratum", F.least(*misses)["draw"].alias("_draw")))
    return (
        df.join(chosen, F.col(strata).eqNullSafe(F.col("_stratum")))
        .filter(_uniform(seed, [F.col("_draw"), *ids]) < rate)
        .drop("_stratum", "_draw")
    )
