"""Writers: Parquet datasets, partitioned or not."""

from landfall.sinks.parquet import write_parquet, write_partitioned

__all__ = ["write_parquet", "write_partitioned"]
