"""Streaming jobs: restarted from their checkpoints, they equal the same work done in batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from landfall import jobs
from landfall.plans.fact import build_fact, read_staged_fact
from landfall.schemas import FACT_SCHEMA
from landfall.sources.tables import read_table
from landfall.streaming import arrivals
from tests.support import assert_same_rows


@pytest.fixture()
def landing(spark, sf0001, scratch):
    """Monthly extract files, newest month first, plus the repeated rows as a late file."""
    raw = read_table(spark, sf0001, "arrival_records")
    staged = f"{scratch}/by_month"
    raw.repartition(4, "i94mon").write.partitionBy("i94mon").parquet(staged)
    files = []
    for month in range(12, 0, -1):
        part = f"{staged}/i94mon={float(month)}"
        if not os.path.isdir(part):
            part = f"{staged}/i94mon={month}"
        files.extend(
            (month, f"{part}/{name}") for name in sorted(os.listdir(part)) if name.endswith(".parquet")
        )
    return raw, files, f"{scratch}/landing"


def _land(spark, files, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, (month, path) in enumerate(files[:upto]):
        target = f"{landing}/extract-{i:03d}.parquet"
        if not os.path.exists(target):
            df = spark.read.parquet(path).withColumn("i94mon", F.lit(float(month)))
            df.toPandas().to_parquet(target, index=False)


def test_port_daily_counts_resume_without_double_counting(spark, landing, scratch):
    raw, files, folder = landing
    half = len(files) // 2
    _land(spark, files, folder, half)
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    arrivals.stream_port_daily_counts(spark, folder, ck, out)
    _land(spark, files, folder, len(files))
    arrivals.stream_port_daily_counts(spark, folder, ck, out)
    arrivals.stream_port_daily_counts(spark, folder, ck, out)
    got = spark.read.parquet(out).select("i94port", "arrival_date", "arrivals").collect()
    expected = arrivals.port_daily_counts(raw).collect()
    assert_same_rows(got, expected, "port daily counts")


def test_dedup_stream_emits_each_record_once(spark, landing, scratch):
    raw, files, folder = landing
    _land(spark, files, folder, 3)
    ck, out = f"{scratch}/ck", f"{scratch}/fact"
    arrivals.stream_dedup_into_fact(spark, folder, ck, out)
    _land(spark, files, folder, len(files))
    # A repeat of already emitted records lands later, as a file of its own.
    spark.read.parquet(f"{folder}/extract-000.parquet").toPandas().to_parquet(
        f"{folder}/extract-999.parquet", index=False
    )
    arrivals.stream_dedup_into_fact(spark, folder, ck, out)
    got = spark.read.schema(FACT_SCHEMA).parquet(out)
    assert got.count() == raw.select("cicid").distinct().count()
    assert_same_rows(got.collect(), build_fact(raw).distinct().collect(), "dedup stream")


def test_fact_sink_restart_keeps_each_row_once(spark, landing, scratch):
    raw, files, folder = landing
    _land(spark, files, folder, 2)
    ck, out = f"{scratch}/ck", f"{scratch}/fact"
    arrivals.stream_fact_sink(spark, folder, ck, out)
    arrivals.stream_fact_sink(spark, folder, ck, out)
    _land(spark, files, folder, len(files))
    arrivals.stream_fact_sink(spark, folder, ck, out)
    got = read_staged_fact(spark, out)
    assert got.columns == list(FACT_SCHEMA.names)
    assert_same_rows(got.collect(), build_fact(raw).collect(), "fact sink")


def test_fact_sink_stopped_while_running_then_restarted(spark, landing, scratch):
    import time

    raw, files, folder = landing
    _land(spark, files, folder, len(files))
    ck, out = f"{scratch}/ck", f"{scratch}/fact"
    query = arrivals.stream_fact_sink(spark, folder, ck, out, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= 1:
            break
        time.sleep(0.2)
    query.stop()
    arrivals.stream_fact_sink(spark, folder, ck, out)
    got = read_staged_fact(spark, out)
    assert_same_rows(got.collect(), build_fact(raw).collect(), "fact sink after stop")


def test_landed_folder_streams_in_full_and_resumes(spark, sf0001, tmp_path):
    """A landed table of several part files gives the batch result; a second call adds nothing."""
    raw = read_table(spark, sf0001, "arrival_records").limit(900)
    root = str(tmp_path / "landed")
    raw.repartition(3).write.parquet(f"{root}/arrival_records.parquet")
    base = str(tmp_path / "stream")
    first = jobs.streaming_fact_sink(spark, root, base)
    assert first.count() == 900
    assert jobs.streaming_fact_sink(spark, root, base).count() == 900
    ids = raw.select("cicid").distinct().count()
    assert jobs.streaming_arrivals_dedup(spark, root).count() == ids
    counts = jobs.streaming_port_daily_counts(spark, root)
    assert counts.agg({"arrivals": "sum"}).first()[0] == 900
