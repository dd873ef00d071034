"""Find and remove passages of evaluation benchmarks in training documents.

Each batch of documents is a shard with an FM-index of its own. The index holds the runs of words
that occur in the benchmark at all and are long enough for a match, which in practice is a small
part of the text. Every benchmark window is searched backwards, its occurrences are located from
sampled suffix positions, and overlapping occurrences are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import fresh_name, map_rows
from landfall.llm.suffixes import FMIndex
from landfall.llm.words import ALPHANUMERIC_LOWER, cut_words, find_words, slices
from landfall.sources.tables import read_table

#: Benchmark text that travels to the tasks at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16 << 20

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(SPAN)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class Phrases(NamedTuple):
    """Distinct benchmark windows as word numbers, by length, and the items that hold each."""

    vocabulary: np.ndarray
    windows: dict[int, tuple[np.ndarray, list[np.ndarray]]]
    items: list[str]


def _phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    words = [find_words(p, ALPHANUMERIC_LOWER) for p in slices(pa.array([t for _, t in items], pa.string()), 1 << 40)]
    vocabulary = np.unique(np.concatenate([w.hashes for w in words]))
    found: dict[int, dict[tuple[int, ...], set[int]]] = {}
    for w in words:
        numbers = (np.searchsorted(vocabulary, w.hashes) + 1).tolist()
        for item, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
            length = min(window, b - a)
            for k in range(a, b - length + 1) if length else ():
                found.setdefault(length, {}).setdefault(tuple(numbers[k : k + length]), set()).add(item)
    windows = {
        length: (np.array(list(w)), [np.array(sorted(i)) for i in w.values()]) for length, w in found.items()
    }
    return Phrases(vocabulary, windows, [name for name, _ in items])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's rows in blocks of bounded size; one empty block if there are none."""
    rows = benchmark.select(benchmark[id_col].cast("string"), benchmark[text_col])
    block, size = [], 0
    for name, text in rows.where(benchmark[text_col].isNotNull()).toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((name or "", text))
        size += len(text)
    yield block


def _search(phrases: Phrases, texts: pa.Array) -> dict[str, pa.Array]:
    """`HITS` of each text of a shard."""
    counts, symbols, rows, places = [], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    shortest = min(phrases.windows, default=0)
    for part in slices(texts):
        words = find_words(part, ALPHANUMERIC_LOWER)
        counts.append(np.diff(words.first))
        if not shortest or not len(words.hashes):
            continue
        at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
        known = phrases.vocabulary[at] == words.hashes
        text = words.text_of_word()
        begins = known & ~np.append(False, known[:-1] & (text[1:] == text[:-1]))
        run = np.cumsum(begins)[known] - 1
        long = np.bincount(run)[run] >= shortest if len(run) else run.astype(bool)
        word, run = np.flatnonzero(known)[long], run[long]
        # A 0 before each run keeps matches from crossing into the next one.
        gap = np.flatnonzero(np.append(True, run[1:] != run[:-1])[: len(run)])
        symbols.append(np.insert(at[word] + 1, gap, 0))
        rows.append(np.insert(part.first_row + text[word], gap, 0))
        places.append(np.insert(word - words.first[text[word]], gap, 0))
    symbols, rows, places = map(np.concatenate, (symbols, rows, places))
    hit, pairs, n = np.zeros(len(symbols) + 1, np.int64), [np.zeros((0, 2), np.int64)], len(texts)
    if len(symbols) > 1:
        index = FMIndex(symbols)
        for length, (windows, items) in phrases.windows.items():
            low, high = index.search(windows)
            for_window = np.repeat(np.arange(len(windows)), high - low)
            before = np.cumsum(high - low) - (high - low)
            start = index.locate(np.arange(len(for_window)) - before[for_window] + low[for_window])
            np.add.at(hit, start, 1)
            np.add.at(hit, start + length, -1)
            seen = np.unique(np.stack([rows[start], for_window], 1), axis=0)
            pairs += [np.stack([np.full(len(items[w]), r), items[w]], 1) for r, w in seen]
    hit = np.flatnonzero(np.cumsum(hit)[:-1] > 0)
    row, place = rows[hit], places[hit]
    same = (row[1:] == row[:-1]) & (place[1:] == place[:-1] + 1)
    first, last = np.append(True, ~same)[: len(hit)], np.append(~same, True)[: len(hit)]
    spans = pa.StructArray.from_arrays([pa.array(place[first]), pa.array(place[last] + 1)], ["start", "end"])
    pairs = np.unique(np.concatenate(pairs), axis=0)
    names = pa.array([phrases.items[i] for i in pairs[:, 1]], pa.string())

    def listed(owner: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), values)

    return {
        "n_words": np.concatenate(counts),
        "spans": listed(row[first], spans),
        "items": listed(pairs[:, 0], names),
    }


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_cols: tuple[str, str] = ("item_id", "text"),
    keep: list[str] | None = None,
    into: str = "leaks",
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into`: n_words, spans and items.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. A benchmark item
    is searched for by every `window` consecutive words, a shorter one as a whole. `spans` are the
    word ranges covered by any occurrence, and `items` the ids of the items that occur. Items without
    words match nothing; NULL documents have no words; repeated rows give repeated results. With an
    empty benchmark nothing is found.
    """
    keep = docs.columns if keep is None else keep
    found, names = docs, []
    for block in _blocks(benchmark, *item_cols):
        phrases = _phrases(block, window) if block else Phrases(np.zeros(0, np.uint64), {}, [])
        names.append(fresh_name(found, "block"))
        carried = list(dict.fromkeys([*keep, text_col, *names[:-1]]))
        found = map_rows(
            found, [text_col], HITS, lambda texts, p=phrases: _search(p, texts), carried, names[-1]
        )
    if len(names) == 1:
        leaks = F.col(names[0])
        return found.select(*keep, leaks.withField("items", F.array_distinct(leaks["items"])).alias(into))
    spans = F.flatten(F.array(*(F.col(f"{n}.spans") for n in names)))
    items = F.array_distinct(F.flatten(F.array(*(F.col(f"{n}.items") for n in names))))
    merged = F.struct(F.col(f"{names[0]}.n_words").alias("n_words"), _merge(spans).alias("spans"), items.alias("items"))
    return found.select(*keep, merged.alias(into))


def _merge(spans):
    """Union of spans of several blocks: sorted, with touching ones joined."""
    empty = F.array().cast(T.ArrayType(SPAN))

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        )

    return F.aggregate(F.array_sort(spans), empty, add)


def cut_spans(docs: DataFrame, spans_col: str, text_col: str = "text", into: str = "cut") -> DataFrame:
    """All columns and a struct `into` with `text`: the text without the words in its spans."""

    def cut(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
        pieces = []
        for part in slices(texts):
            own = spans.slice(part.first_row, len(part))
            counts = np.asarray(own.value_lengths().fill_null(0))
            if not counts.any():
                pieces.append(texts.slice(part.first_row, len(part)).fill_null(""))
                continue
            words = find_words(part, ALPHANUMERIC_LOWER)
            ranges, base = own.flatten(), np.repeat(words.first[:-1], counts)
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edge, base + np.asarray(ranges.field("start")), 1)
            np.add.at(edge, base + np.asarray(ranges.field("end")), -1)
            pieces.append(cut_words(part, words, np.cumsum(edge)[:-1] > 0))
        return {"text": pa.concat_arrays(pieces)}

    result = T.StructType([T.StructField("text", T.StringType())])
    return map_rows(docs, [text_col, spans_col], result, cut, docs.columns, into)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items occur.

    `items_sha256` is the SHA-256 of the occurring item ids, sorted as strings and joined by commas.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    leaks = find_benchmark_passages(docs, read_table(spark, root, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return leaks.select(
        "doc_id",
        "leaks.n_words",
        n_hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
