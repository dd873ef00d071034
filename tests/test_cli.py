"""The command-line runner lists the jobs and writes one job's result as Parquet."""

from __future__ import annotations

import contextlib
import io

from landfall.__main__ import available_jobs, main


def test_lists_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["--list"]) == 0
    names = [line.split(":")[0] for line in out.getvalue().splitlines()]
    assert "busiest_port_by_month" in names and "warehouse_daily_run" in names
    assert "fact" not in names and "new_warehouse" not in names
    assert set(names) == set(available_jobs())


def test_runs_a_job(spark, sf0001, scratch):
    assert main(["busiest_port_by_month", sf0001, f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["i94yr", "i94mon", "i94port", "arrivals", "port_rank"]
    assert written.count() >= 12
