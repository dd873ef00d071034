"""The arrivals fact: build from raw records, stage, read back, deduplicate, reload and merge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.functions.casts import whole_number, whole_number_equals
from landfall.functions.dates import sas_date
from landfall.schemas import (
    FACT_COLUMNS,
    FACT_PARTITION_COLUMNS,
    FACT_SCHEMA,
    SAS_DATE_COLUMNS,
    WHOLE_NUMBER_COLUMNS,
)
from landfall.sinks.parquet import write_partitioned



def fact_columns() -> list:
    """Expressions turning raw arrival columns into the sixteen typed fact columns."""
    exprs = []
    for name in FACT_COLUMNS:
        if name == "cicid":
            exprs.append(F.col("cicid").cast("bigint").alias("cicid"))
        elif name in WHOLE_NUMBER_COLUMNS:
            exprs.append(whole_number(name).alias(name))
        elif name in SAS_DATE_COLUMNS:
            exprs.append(sas_date(name).alias(name))
        else:
            exprs.append(F.col(name).cast("string").alias(name))
    return exprs


def build_fact(raw: DataFrame) -> DataFrame:
    """Raw arrival records -> the arrivals fact, one row out per row in.

    Numbers become whole numbers (NULL where NaN, NULL or out of range), day counts become dates,
    text is kept as is, and the other twelve raw columns are left out. There is no filter and no
    deduplication. It is one projection, so Spark fuses it into the scan's stage and reads only
    the sixteen columns it needs.
    """
    return raw.select(*fact_columns())


def stage_fact(
    fact: DataFrame, path: str, replace: str = "all", balance_files: bool = True
) -> None:
    """Write the fact as Parquet partitioned by extract year and month.

    ``replace="all"`` replaces the previously staged fact; ``"present"`` replaces only the
    months present in ``fact``. Rows are rebalanced by month first, for well-sized files, unless
    the caller knows its input to be clustered (see ``write_partitioned``).
    """
    write_partitioned(
        fact.select(*FACT_COLUMNS), path, FACT_PARTITION_COLUMNS, replace=replace,
        balance_files=balance_files,
    )


def read_staged_fact(
    spark: SparkSession, path: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Read a staged fact back in the fact's column order, optionally one extract month only.

    The declared schema types the partition columns as INT. The month filter is applied on the
    partition columns, so only the matching month folders are listed and read.
    """
    df = spark.read.schema(FACT_SCHEMA).parquet(path)
    if year is not None:
        df = df.filter(F.col("i94yr") == year)
    if month is not None:
        df = df.filter(F.col("i94mon") == month)
    return df.select(*FACT_COLUMNS)


def dedup_fact(fact: DataFrame) -> DataFrame:
    """One fact row per record id.

    Rows with equal ``cicid`` are copies, so any one of them may be kept. Spark deduplicates with
    a partial aggregate before the shuffle, so even a record repeated in a large share of the rows
    reaches the shuffle about once per map task.
    """
    return fact.dropDuplicates(["cicid"]).select(*FACT_COLUMNS)


@dataclass(frozen=True)
class DedupReport:
    """Rows before and after removing repeated records."""

    rows_in: int
    rows_out: int

    @property
    def removed(self) -> int:
        return self.rows_in - self.rows_out


def stage_deduplicated(fact: DataFrame, path: str) -> DedupReport:
    """Write one fact row per record id to ``path`` and report how many repeats were removed.

    Input and output rows are counted by observations on the same write, so the report costs no
    extra pass over the data.
    """
    seen, kept = Observation("fact_rows_in"), Observation("fact_rows_out")
    rows_in = fact.observe(seen, F.count(F.lit(1)).alias("rows"))
    deduped = dedup_fact(rows_in).observe(kept, F.count(F.lit(1)).alias("rows"))
    deduped.write.mode("overwrite").parquet(path)
    return DedupReport(seen.get["rows"], kept.get["rows"])


def reload_month(
    spark: SparkSession, raw: DataFrame, staged_path: str, year: int, month: int
) -> None:
    """Rebuild one extract month of the staged fact, leaving every other month untouched.

    The raw rows of that month are selected with a range on the raw columns, which the Parquet
    scan pushes down, rebuilt, and written over the month's own folder; running it twice gives the
    same folder. If the extract no longer has rows of the month, the folder ends up without rows.
    """
    month_rows = raw.filter(
        whole_number_equals("i94yr", year) & whole_number_equals("i94mon", month)
    )
    folder = f"{staged_path.rstrip('/')}/i94yr={year}/i94mon={month}"
    rows = build_fact(month_rows).select(*FACT_COLUMNS).drop(*FACT_PARTITION_COLUMNS)
    rows.hint("rebalance").write.mode("overwrite").parquet(folder)


def merge_by_key(
    current: DataFrame | None, incoming: DataFrame, key: str = "cicid"
) -> DataFrame:
    """Rows of ``current`` merged with ``incoming`` by ``key``: new keys are inserted, existing
    keys take the incoming row. Incoming rows with equal keys are copies and give one row.

    Both sides are unioned with a priority and reduced per key in one aggregation, a single
    shuffle with a partial aggregate per task, instead of an anti-join plus a deduplication.
    Merging the same batch again gives the same rows.
    """
    cols = list(incoming.columns)
    tagged = incoming.select(F.lit(1).alias("_prio"), *cols)
    if current is not None:
        tagged = current.select(F.lit(0).alias("_prio"), *cols).unionByName(tagged)
    others = [c for c in cols if c != key]
    merged = tagged.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col("_prio")).alias("_row")
    )
    return merged.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def upsert_into(
    spark: SparkSession, table_path: str | None, incoming: DataFrame, new_path: str,
    key: str = "cicid",
) -> str:
    """Merge ``incoming`` into the Parquet table at ``table_path`` and write the result to
    ``new_path``, a new snapshot folder; returns ``new_path``.

    Writing a new snapshot instead of overwriting in place keeps the previous snapshot readable
    until the merge has fully succeeded, so a failed merge leaves the table as it was.
    """
    current = spark.read.schema(incoming.schema).parquet(table_path) if table_path else None
    merged = merge_by_key(current, incoming, key)
    merged.write.mode("errorifexists").parquet(new_path)
    return new_path
