"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.rows import stored


def _point_to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Point the larger (`upward`) or the smaller neighbours of each node to its smallest one."""
    around = links.union(links.select("v", "u")) if upward else links
    least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    near = around.join(least, "u")
    if upward:
        moved = near.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = near.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v"))
        )
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (two integer columns); the smallest node names it.

    Alternates two steps that only ever group by node and keep one minimum, so a node with very many
    neighbours is summed up before the shuffle. Each round is written to the shared work folder. The
    number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = stored(links.where("u <> v").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = stored(_point_to_smallest(_point_to_smallest(links, True), False), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
