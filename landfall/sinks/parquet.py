"""Parquet sinks that replace a dataset, or only the partitions present in the new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    replace: str = "all",
    balance_files: bool = True,
) -> None:
    """Write a Parquet dataset partitioned by ``columns``.

    ``replace="all"`` replaces the whole dataset. ``replace="present"`` replaces only the
    partitions that occur in ``df`` and leaves the others untouched (dynamic partition
    overwrite, set for this write only).

    By default rows are first rebalanced on the partition columns, so adaptive execution splits
    large partitions and merges small ones into well-sized files, however the input is ordered.
    ``balance_files=False`` saves that shuffle for input that is clustered by the partition columns
    already; then each task writes one file per partition value it holds.
    """
    if replace not in ("all", "present"):
        raise ValueError("replace must be 'all' or 'present'")
    if balance_files:
        df = df.hint("rebalance", *columns)
    writer = df.write.mode("overwrite").partitionBy(*columns)
    if replace == "present":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
