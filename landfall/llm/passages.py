"""Remove passages that an earlier document already has.

A passage is a window of `window` consecutive words. Comparing every window of every document
would shuffle one row per word. Instead, shorter anchors are hashed only at positions that a
difference cover selects modulo its period: whatever the positions of one passage in two documents,
some shift below the period is selected in both, so they share an aligned anchor. Shared anchors
are then extended: only windows that hold one are hashed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import emit_rows, fresh_name, map_rows
from landfall.llm.sharing import MARKS, same_hash_as_marked, settle_in_batch, shared_positions
from landfall.llm.words import SPACED, Words, cut_words, find_words, slices, window_hashes
from landfall.sources.tables import read_table

#: Perfect difference sets: every number modulo the period is a difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (1, 5, 11, 24, 25, 27),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

CUT = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
    ]
)


class Anchors:
    """Anchor length and positions for passages of `window` words."""

    def __init__(self, window: int):
        self.window = window
        self.period = max(p for p in DIFFERENCE_COVERS if p <= max(1, window * 2 // 3))
        self.length = window - self.period + 1
        self.selected = np.zeros(self.period, bool)
        self.selected[list(DIFFERENCE_COVERS[self.period])] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per word that can start an anchor: hash, text, position; and which are selected."""
        hashes = window_hashes(words, self.length)
        texts = words.text_of_word()[: len(hashes)]
        at = np.arange(len(hashes))
        positions = at - words.first[texts]
        size = np.diff(words.first)[texts]
        chosen = self.selected[positions % self.period] & (size >= self.window)
        return hashes, texts, positions, chosen & (positions + self.length <= size)


def _marked(words: Words, rows: range, positions: pa.ListArray, n: int) -> np.ndarray:
    """Flags of the listed word positions of each text; position lists may be NULL."""
    flags = np.zeros(n, bool)
    part = positions.slice(rows.start, len(rows))
    counts = np.asarray(part.value_lengths().fill_null(0))
    flags[np.repeat(words.first[:-1], counts) + np.asarray(part.flatten(), np.int64)] = True
    return flags


def _anchor_rows(anchors: Anchors):
    def rows(doc_ids: pa.Array, texts: pa.Array) -> Iterator[dict]:
        ids, found = doc_ids.to_numpy(), []
        for part in slices(texts):
            words = find_words(part, SPACED)
            hashes, text, position, chosen = anchors.find(words)
            found.append((hashes[chosen], ids[part.first_row + text[chosen]], position[chosen]))
        yield settle_in_batch(*map(np.concatenate, zip(*found)), earlier_only=False)

    return rows


def _window_rows(anchors: Anchors):
    def rows(doc_ids: pa.Array, texts: pa.Array, shared: pa.Array) -> Iterator[dict]:
        some = shared.is_valid()
        texts, shared = texts.filter(some), shared.filter(some)
        if not len(texts):
            return
        ids, found = doc_ids.filter(some).to_numpy(), []
        for part in slices(texts):
            words = find_words(part, SPACED)
            hashes, text, position, chosen = anchors.find(words)
            here = _marked(words, range(part.first_row, part.first_row + len(part)), shared, len(hashes))
            here[chosen] = same_hash_as_marked(hashes[chosen], text[chosen], here[chosen])
            seen = np.append(0, np.cumsum(here))
            full = window_hashes(words, anchors.window)
            at = np.arange(len(full))
            inside = at + anchors.window <= words.first[text[: len(full)] + 1]
            at = at[inside & (seen[np.minimum(at + anchors.period, len(here))] > seen[at])]
            found.append((full[at], ids[part.first_row + text[at]], position[at]))
        yield settle_in_batch(*map(np.concatenate, zip(*found)), earlier_only=True)

    return rows


def _cut(window: int):
    def cut(texts: pa.Array, repeated: pa.Array) -> dict[str, pa.Array]:
        pieces, n_words, n_removed = [], [], []
        for part in slices(texts):
            words = find_words(part, SPACED)
            n = len(words.hashes)
            starts = _marked(words, range(part.first_row, part.first_row + len(part)), repeated, n)
            if starts.any():
                full, text = window_hashes(words, window), words.text_of_word()
                at = np.flatnonzero(
                    np.arange(len(full)) + window <= words.first[text[: len(full)] + 1]
                )
                at = at[same_hash_as_marked(full[at], text[at], starts[at])]
                change = np.bincount(at, minlength=n + 1) - np.bincount(at + window, minlength=n + 1)
                removed = np.cumsum(change)[:n] > 0
            else:
                removed = np.zeros(n, bool)
            sums = np.append(0, np.cumsum(removed))[words.first]
            n_words.append(np.diff(words.first))
            n_removed.append(np.diff(sums))
            pieces.append(cut_words(part, words, removed))
        return {
            "text": pa.concat_arrays(pieces),
            "n_words": np.concatenate(n_words),
            "n_removed": np.concatenate(n_removed),
        }

    return cut


def cut_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    into: str = "cut",
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into`: text, n_words, n_removed.

    `text` is the document without the words of any `window`-word passage that also starts in a
    document with a smaller id; passages are judged on the input, not on what is left. Words are
    runs without ASCII white space, compared exactly. NULL and blank texts have no words and come
    back as empty text. Rows without an id are returned uncut and cut nothing elsewhere. Rows that
    repeat an id count as one document: none cuts another. An empty table gives an empty result.
    """
    anchors = Anchors(window)
    keep = docs.columns if keep is None else keep
    with_id = docs.where(docs[id_col].isNotNull())
    shared = shared_positions(
        emit_rows(with_id, [id_col, text_col], MARKS, _anchor_rows(anchors)), earlier_only=False
    )
    spot, key = fresh_name(docs, "found_at"), fresh_name(docs, "found_in")

    def with_positions(found: DataFrame) -> DataFrame:
        # Both joins shuffle the documents alike, so Spark does it once.
        found = found.select(F.col("doc_id").alias(key), F.col("positions").alias(spot))
        return docs.join(found, docs[id_col] == found[key], "left")

    windows = emit_rows(
        with_positions(shared), [id_col, text_col, spot], MARKS, _window_rows(anchors)
    )
    repeated = shared_positions(windows, earlier_only=True)
    return map_rows(with_positions(repeated), [text_col, spot], CUT, _cut(window), keep, into)


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed with repeated 50-word passages, digest of the rest.

    The digest is the SHA-256 of the kept words joined by single spaces.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = cut_repeated_passages(docs, keep=["doc_id"])
    words = F.trim(F.regexp_replace("cut.text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(words, 256).alias("kept_sha256"))
