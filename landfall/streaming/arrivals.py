"""Structured Streaming jobs over arrival record files as they land.

Each job reads new Parquet files from a landing folder, keeps its progress (and any state) in a
checkpoint folder, and can be stopped and started again at any time: a restarted query resumes
after the last committed batch, so no record is lost or counted twice. With
``available_now=True`` a call processes every file present and returns; without it the query
keeps running and the caller gets the running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import sas_date
from landfall.plans.fact import build_fact
from landfall.schemas import ARRIVAL_RECORDS_SCHEMA, FACT_COLUMNS, FACT_PARTITION_COLUMNS


def read_arrival_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Arrival record files in ``source_dir`` matching ``pattern``, as a stream.

    A batch takes all files that have landed, or ``files_per_batch`` at most.
    """
    reader = spark.readStream.schema(ARRIVAL_RECORDS_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def port_daily_counts(records: DataFrame) -> DataFrame:
    """Running count of records per port of entry and arrival day.

    There is no watermark: a record is counted whatever its arrival day and however late it
    comes. The state holds one count per (port, day), so it grows with ports times days, not
    with records.
    """
    return records.groupBy(
        "i94port", sas_date("arrdate").alias("arrival_date")
    ).agg(F.count(F.lit(1)).alias("arrivals"))


def stream_port_daily_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count arrivals per port and day continuously, publishing the full table each batch.

    Every batch replaces ``output_dir`` with the complete counts. Replaying a batch after a
    restart writes the same table again, so the published counts never double.
    """
    counts = port_daily_counts(read_arrival_stream(spark, source_dir, pattern, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    return _run(writer, available_now)


def stream_dedup_into_fact(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append fact rows to ``output_dir``, each record id once, however late a repeat arrives.

    The set of record ids seen so far is kept as streaming state, spread over the shuffle
    partitions by id; the file sink's commit log makes the appends exactly-once.
    """
    facts = build_fact(read_arrival_stream(spark, source_dir, pattern, files_per_batch))
    unique = facts.dropDuplicates(["cicid"]).select(*FACT_COLUMNS)
    writer = (
        unique.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    return _run(writer, available_now)


def stream_fact_sink(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append raw arrival records, as fact rows, to the month-partitioned fact folder.

    Every input row is written once (repeats kept). The file sink records each batch's files in
    its commit log, and readers of the folder see only committed files, so a stop in the middle
    of a batch leaves no partial or doubled rows.
    """
    facts = build_fact(read_arrival_stream(spark, source_dir, pattern, files_per_batch))
    writer = (
        facts.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*FACT_PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    return _run(writer, available_now)
