"""Top-k per group with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(
    df: DataFrame, group_by: Sequence[str], order_by: str, k: int = 1, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, largest ``order_by`` first.

    Rank is 1 + the number of rows of the group with a strictly larger value, so tied rows share
    a rank and are all kept. Spark plans the rank filter as a group limit that already trims each
    group before the shuffle.
    """
    w = Window.partitionBy(*group_by).orderBy(F.col(order_by).desc())
    return df.withColumn(rank_name, F.rank().over(w)).filter(F.col(rank_name) <= k)
