"""landfall: a Spark-native warehouse build and analytics library for traveller arrival records.

Raw inputs (a decoded arrival extract, city temperatures, city demographics, airport codes and
two code lookups) are turned into a star schema: the ``arrivals`` fact with ``dates``,
``weather``, ``states`` and ``airports`` dimensions. The tables are staged as Parquet, loaded into
catalog tables, checked, and queried. Every step is a plain function over Spark DataFrames.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]
