"""Positions in a global sort order, computed without moving all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_index(
    df: DataFrame, order_by: Sequence[str], index_name: str = "position", partitions: int = 0
) -> DataFrame:
    """Add the 0-based position of each row in the order given by ``order_by``.

    The order must be total (ties broken by a key) for positions to be repeatable. Rows are
    range-partitioned on the order, numbered within each partition, and shifted by the sizes of
    the partitions before them; only one count per partition reaches the driver. The numbered
    rows are checkpointed first, so both passes see the same partitioning.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order_by]
    ranged = df.repartitionByRange(n_parts, *cols).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint()
    sizes = sorted(
        (r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    offsets, total = {}, 0
    for pid, n in sizes:
        offsets[pid] = total
        total += n
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)) - 1
    return ranged.withColumn(
        index_name, (local + F.element_at(offset_map, F.col("_pid"))).cast("bigint")
    ).drop("_pid")
