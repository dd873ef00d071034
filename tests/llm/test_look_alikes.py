"""Words made so that a plain polynomial hash modulo 2**64 cannot tell them apart."""

from __future__ import annotations

import pytest
import tiktoken
from pyspark.sql import functions as F

from landfall.llm.contamination import find_benchmark_passages
from landfall.llm.likelihood import score_texts
from landfall.llm.near_copies import near_copy_groups
from landfall.llm.passages import cut_repeated_passages
from landfall.llm.repetition import measure_repetition
from landfall.llm.substrings import cut_repeated_strings
from landfall.llm.tokens import SPLIT_PATTERN, decode_ids, encode_texts, rank_file_data, read_ranks

#: The Thue-Morse sequence in two letters, and the same with the letters swapped.
ONE = "".join("ab"[i.bit_count() % 2] for i in range(2048))
OTHER = ONE.translate(str.maketrans("ab", "ba"))
REST = " ".join(f"w{i}" for i in range(60))


@pytest.fixture(scope="module")
def pair(spark):
    return spark.createDataFrame([(1, ONE), (2, OTHER)], "doc_id long, text string").coalesce(1)


@pytest.fixture(scope="module")
def passages(spark):
    return spark.createDataFrame([(1, f"{ONE} {REST}"), (2, f"{OTHER} {REST}")], "doc_id long, text string")


def test_token_ids(pair):
    ranks = rank_file_data()
    library = tiktoken.Encoding("x", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    found = decode_ids(encode_texts(pair, ranks).select("*", "encoded.ids"), ranks, "ids", ["text", "encoded"])
    for row in found.collect():
        assert row.encoded.n_tokens == len(library.encode_ordinary(row.text))
        assert row.decoded.text.decode() == row.text


def test_near_copies(pair):
    assert {r.component_id for r in near_copy_groups(pair).collect()} == {1, 2}


def test_repeated_passages(passages):
    cut = {r.doc_id: r.cut for r in cut_repeated_passages(passages, window=61).collect()}
    assert (cut[1].n_removed, cut[2].n_removed) == (0, 0)


def test_repeated_strings(pair):
    got = {r.doc_id: r.cut.n_removed for r in cut_repeated_strings(pair, length=2048).collect()}
    assert got == {1: 0, 2: 0}


def test_benchmark_passages(pair, spark):
    benchmark = spark.createDataFrame([("item", OTHER)], "item_id string, text string")
    found = {r.doc_id: r.leaks["items"] for r in find_benchmark_passages(pair, benchmark).collect()}
    assert found == {1: [], 2: ["item"]}


def test_repetition(spark):
    lines = spark.createDataFrame([(1, f"{ONE} c d\n{OTHER} c d\nx")], "doc_id long, text string")
    quality = measure_repetition(lines).first().quality
    assert (quality.n_dup_lines, quality.n_repeat_words, quality.longest_repeat) == (0, 0, 2)


def test_known_words(pair):
    scores = {r.doc_id: r.n_known for r in score_texts(pair, F.col("doc_id") == 2, rank_file_data()).collect()}
    assert scores == {1: 2, 2: 1}
