"""Clean a document table for language-model training and encode it, stage by stage.

Each stage takes (spark, documents, folder of the raw tables) and returns a table. Between stages
the table is written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.contamination import cut_spans, find_benchmark_passages
from landfall.llm.near_copies import drop_near_copies
from landfall.llm.passages import cut_repeated_passages
from landfall.llm.repetition import acceptable, measure_repetition
from landfall.llm.rows import fresh_name, stored
from landfall.llm.tokens import decode_ids, encode_texts, rank_file_data
from landfall.sources.tables import read_table


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """`columns`, with the text replaced and its length in characters kept true."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*(new[c].alias(c) if c in new else F.col(c) for c in columns))


def reject_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves, those without text included.

    Rows are judged by themselves, so repeated rows stay or go together.
    """
    quality = fresh_name(docs, "quality")
    return measure_repetition(docs, into=quality).where(acceptable(quality)).drop(quality)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-copies.

    Rows without text or without an id all stay; of rows that repeat an id one stays.
    """
    return drop_near_copies(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words and more that a document with a smaller id has too.

    Texts without such a passage stay as they are, NULL included. Rows without an id lose nothing, and
    rows that repeat an id don't cut each other.
    """
    cut = fresh_name(docs, "cut")
    found = cut_repeated_passages(docs, into=cut)
    text = F.when(F.col(f"{cut}.n_removed") > 0, F.col(f"{cut}.text")).otherwise(F.col("text"))
    new = fresh_name(found, "new_text")
    return _with_text(found.withColumn(new, text), new, docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut every passage that an evaluation benchmark holds; a missing text becomes an empty one."""
    leaks, cut = fresh_name(docs, "leaks"), fresh_name(docs, "cut")
    spans = fresh_name(docs, "spans")
    found = find_benchmark_passages(docs, read_table(spark, root, "benchmark"), into=leaks)
    found = found.withColumn(spans, F.col(f"{leaks}.spans")).drop(leaks)
    return _with_text(cut_spans(found, spans, into=cut), f"{cut}.text", docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document instead of its text, and whether they decode to exactly that text.

    Adds n_tokens, ids and round_trip, with an underscore behind a name that is taken. A missing text
    has no ids.
    """
    ranks = rank_file_data()
    keep = [c for c in docs.columns if c != "text"]
    digest, encoded, decoded = (fresh_name(docs, c) for c in ("text_sha256", "encoded", "decoded"))
    n_tokens, ids, round_trip = (fresh_name(docs, c) for c in ("n_tokens", "ids", "round_trip"))
    hashed = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    found = encode_texts(hashed, ranks, keep=[*keep, digest], into=encoded)
    found = found.select(
        *keep, digest, F.col(f"{encoded}.n_tokens").alias(n_tokens), F.col(f"{encoded}.ids").alias(ids)
    )
    same = F.sha2(F.col(f"{decoded}.text"), 256) == F.col(digest)
    return decode_ids(found, ranks, ids, found.columns, decoded).select(*keep, n_tokens, ids, same.alias(round_trip))


STAGES = [
    ("quality rules", reject_poor_text),
    ("near-copies", keep_one_copy),
    ("shared passages", cut_shared_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in folder `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
