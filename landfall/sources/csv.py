"""CSV exports and code lookups, read with declared types and bound by header name.

Every reader takes the header's column names, reads values as text, and casts each declared
column by name. So a file whose columns come in another order, or with extra columns, still binds
each value to the right column, and no pass over the data is spent on schema inference. Only
empty fields become NULL; text such as ``NA`` stays text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.schemas import AIRPORT_CODES_SCHEMA, DEMOGRAPHICS_SCHEMA, TEMPERATURES_SCHEMA

# Header names of the demographics export that do not follow the snake-case rule.
DEMOGRAPHICS_RENAMES = {"City": "city", "State": "state", "Count": "count"}


def _text_reader(spark: SparkSession, sep: str, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)  # a header in another order is an error, not a shift
    )


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text.try_cast(dtype)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    multiline: bool = False,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a header CSV; with ``schema``, cast each declared column by its header name.

    ``renames`` maps header names to column names before binding. A declared column missing
    from the header raises ``ValueError``. ``multiline`` allows quoted fields with line breaks;
    such files are read whole by one task each, so keep it off for large single files whose
    fields never break lines.
    """
    text = _text_reader(spark, sep, multiline).csv(path)
    if renames:
        text = text.withColumnsRenamed(dict(renames))
    if schema is None:
        return text
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks declared columns {missing}")
    return text.select(
        *[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields]
    )


def infer_schema(text: DataFrame) -> T.StructType:
    """The narrowest type that all values of each text column fit: INT, BIGINT, DOUBLE, DATE or STRING.

    Every value counts, wherever it stands; NULL and empty text fit any type, and a column without
    other values is text. All columns are tested in one pass that keeps a few flags per task.
    """
    numbers = [("int", r"^[+-]?[0-9]+$"), ("bigint", r"^[+-]?[0-9]+$"),
               ("double", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")]
    tests = []
    for k, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        filled = F.when(value != "", value)
        fits = {t: filled.rlike(pattern) & filled.try_cast(t).isNotNull() for t, pattern in numbers}
        fits["date"] = filled.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(filled, "yyyy-MM-dd").isNotNull()
        tests += [F.bool_and(F.when(filled.isNotNull(), test)).alias(f"{t}_{k}") for t, test in fits.items()]
    found = text.agg(*tests).first() if tests else None
    return T.StructType([
        T.StructField(name, T.StructType.fromDDL(
            "v " + next((t for t in ("int", "bigint", "double", "date") if found[f"{t}_{k}"]), "string")
        )[0].dataType)
        for k, name in enumerate(text.columns)
    ])


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",", multiline: bool = False) -> DataFrame:
    """Read a header CSV without a declared schema, with the types that all its values fit.

    It reads the file twice, once to find the types; a declared schema saves that (see ``scan_csv``).
    """
    text = scan_csv(spark, path, sep=sep, multiline=multiline)
    return text.select(*[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in infer_schema(text)])


def snake_case(name: str) -> str:
    """Lower case, with spaces and hyphens as underscores (``Foreign-born`` -> ``foreign_born``)."""
    return re.sub(r"[ \-]+", "_", name.strip()).lower()


def read_temperatures_csv(spark: SparkSession, path: str) -> DataFrame:
    """The city temperature export: ``dt`` as DATE, readings as DOUBLE, the rest as text."""
    return scan_csv(spark, path, TEMPERATURES_SCHEMA)


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated demographics export, header names turned into snake case."""
    header = _text_reader(spark, ";", False).csv(path).columns
    renames = {h: DEMOGRAPHICS_RENAMES.get(h, snake_case(h)) for h in header}
    return scan_csv(spark, path, DEMOGRAPHICS_SCHEMA, sep=";", renames=renames)


def read_airport_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport code export. Names may hold commas, doubled quotes and line breaks."""
    return scan_csv(spark, path, AIRPORT_CODES_SCHEMA, multiline=True)


def read_lookup(
    spark: SparkSession, path: str, code_type: T.DataType = T.LongType()
) -> DataFrame:
    """A two-column code -> name lookup as (code, name), whatever its header names.

    Country codes are whole numbers (code 0 is real); state codes are text, so the catch-all
    ``99`` stays the string ``99``.
    """
    text = _text_reader(spark, ",", False).csv(path)
    code, name = text.columns[:2]
    return text.select(
        _typed(F.col(f"`{code}`"), code_type).alias("code"), F.col(f"`{name}`").alias("name")
    )


def scan_csv_permissive(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    quarantine_path: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read a CSV with a declared schema, keeping malformed lines.

    Fields that do not fit the schema become NULL and the line is flagged ``is_corrupt``; no
    line is dropped. With ``quarantine_path``, the raw text of every flagged line is written
    there as JSON (column ``line``) for later repair. The parsed lines are checkpointed once, so
    the quarantine write and the returned table read the file a single time.
    """
    corrupt = "_corrupt_record"
    with_raw = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    parsed = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)  # a header in another order is an error, not a shift
        .option("columnNameOfCorruptRecord", corrupt)
        .schema(with_raw)
        .csv(path)
        .checkpoint()
    )
    if quarantine_path is not None:
        parsed.filter(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("line")).write.mode(
            "overwrite"
        ).json(quarantine_path)
    return parsed.select(
        *[f.name for f in schema.fields], F.col(corrupt).isNotNull().alias("is_corrupt")
    )
