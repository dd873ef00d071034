"""Comparison helpers: DataFrames against each other, against rows, and against DuckDB SQL."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

from landfall.schemas import BACKFILL_TABLE, RAW_TABLES
from landfall.sources.tables import table_path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected, what: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{what}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{what}: row width differs at {i}: {ra} vs {re_}"
        assert all(close(x, y) for x, y in zip(ra, re_)), f"{what}: row {i}: {ra} != {re_}"


def duckdb_rows(root: str, sql: str):
    """Run ``sql`` in DuckDB with the raw tables of ``root`` registered as views."""
    con = duckdb.connect()
    for name in (*RAW_TABLES, BACKFILL_TABLE):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
