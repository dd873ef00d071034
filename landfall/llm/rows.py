"""Run a function over the texts of a table, batch by batch, next to the columns it keeps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from landfall.session import scratch_path

Columns = dict[str, pa.Array]

#: Rows are handed to functions in pieces of about this size, which bounds a task's memory.
PIECE_BYTES = 8 << 20


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)
            pa.default_memory_pool().release_unused()


def map_rows(
    table: DataFrame,
    inputs: Sequence[str],
    result: T.StructType,
    function: Callable[..., Columns],
    keep: Sequence[str] = (),
    into: str | None = None,
) -> DataFrame:
    """The `keep` columns, then what `function` returns for the `inputs` columns, row for row.

    `into` names one struct column that takes the results, so that they never clash with kept
    columns; without it each result is a column of its own.
    """
    names = result.names
    added = [T.StructField(into, result)] if into else list(result)
    types = [table.schema[c] for c in keep] + added
    keep, inputs = list(keep), list(inputs)
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            kept = batch.columns[:width]
            found = function(*batch.columns[width:])
            made = [pa.array(found[n]) if not isinstance(found[n], pa.Array) else found[n] for n in names]
            if into:
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.StructArray.from_arrays(made, names)], [*keep, into]
                )
            else:
                yield pa.RecordBatch.from_arrays([*kept, *made], [*keep, *names])

    source = table.select(*(table[c] for c in keep), *(table[c].alias(f"in_{i}") for i, c in enumerate(inputs)))
    return source.mapInArrow(run, T.StructType(types))


def emit_rows(
    table: DataFrame,
    inputs: Sequence[str],
    result: T.StructType,
    function: Callable[..., Iterator[Columns]],
) -> DataFrame:
    """Any number of new rows for each batch of the `inputs` columns."""
    inputs, names = list(inputs), result.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for found in function(*batch.columns):
                    yield pa.RecordBatch.from_arrays([pa.array(found[n]) for n in names], names)

    return table.select(*(table[c].alias(f"in_{i}") for i, c in enumerate(inputs))).mapInArrow(run, result)


def fresh_name(table: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until the table has no such column."""
    taken = {c.lower() for c in table.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write the table to a new folder in the shared work folder and read it back.

    This cuts the lineage: if executors are lost later, their tasks read the files again.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
