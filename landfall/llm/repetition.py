"""Quality rules on text that repeats itself.

Per document a suffix array over its words is sorted by prefix doubling, and the longest common
prefixes of neighbouring suffixes give the longest repeat that starts at each word. The union of
these spans and the longest of them tell templates, loops and boilerplate from prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import map_rows
from landfall.llm.suffixes import sort_suffixes
from landfall.llm.words import LINES, SPACED, Texts, find_words, mix, slices
from landfall.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"

QUALITY = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("n_covered_words", T.LongType()),
        T.StructField("longest_repeat", T.LongType()),
    ]
)

_SPACE = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
#: First bytes of characters that belong to words.
_WORD_CHAR = np.array([(b & 0xC0) != 0x80 for b in range(256)]) & ~_SPACE
_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest string from it that starts at another place too.

    `symbols` holds words such that no word is shared between documents, so repeats stay inside one.
    """
    n = len(symbols)
    found = np.zeros(n, np.int64)
    if n < 2:
        return found
    order, ranks = sort_suffixes(symbols)
    tied = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    left, right = order[tied], order[tied + 1]
    length = np.zeros(len(tied), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = np.minimum(left + length, n), np.minimum(right + length, n)
        length += (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
    found[left] = length
    found[right] = np.maximum(found[right], length)
    return found


def _covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edge)[:n] > 0


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[bounds])


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _measure(part: Texts, min_repeat: int) -> dict[str, np.ndarray]:
    words, lines = find_words(part, SPACED), find_words(part, LINES)
    n, bounds = len(words.hashes), words.first
    repeats = longest_repeats(_in_text(words.hashes, words.text_of_word()))
    thrice = np.flatnonzero(repeats >= 3)
    long = np.flatnonzero(repeats >= min_repeat)
    inked = np.append(0, np.cumsum(~_SPACE[part.data] & True))
    line_text = lines.text_of_word()
    full = inked[lines.ends] > inked[lines.starts]
    line_ids, line_text = _in_text(lines.hashes, line_text)[full], line_text[full]
    _, once = np.unique(line_ids, return_index=True)
    repeated = np.ones(len(line_ids), bool)
    repeated[once] = False
    padded = np.append(repeats, 0)
    longest = np.maximum.reduceat(padded, np.minimum(bounds[:-1], n)) if len(part) else padded[:0]
    return {
        "n_words": np.diff(bounds),
        "word_chars": _per_text(_WORD_CHAR[part.data], part.offsets),
        "n_symbols": _per_text(_SYMBOL[part.data], part.offsets),
        "n_dup_lines": np.bincount(line_text[repeated], minlength=len(part)),
        "n_repeat_words": _per_text(_covered(thrice, 3, n), bounds),
        "n_covered_words": _per_text(_covered(long, repeats[long], n), bounds),
        "longest_repeat": np.where(np.diff(bounds) > 0, longest, 0),
    }


def measure_repetition(
    docs: DataFrame,
    text_col: str = "text",
    min_repeat: int = 8,
    keep: list[str] | None = None,
    into: str = "quality",
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into` of counts per row.

    Words are runs without ASCII white space. `n_repeat_words` counts words inside 3-word windows
    that occur twice or more; `n_covered_words` those inside any repeated string of `min_repeat`
    words or more, first occurrence included; `longest_repeat` is the longest repeated string in
    words (it may overlap itself). NULL and blank texts have zero counts. Each row is measured by
    itself, so repeated rows give repeated results and an empty table an empty one.
    """

    def measure(texts: pa.Array) -> dict[str, np.ndarray]:
        parts = [_measure(part, min_repeat) for part in slices(texts)]
        return {name: np.concatenate([p[name] for p in parts]) for name in QUALITY.names}

    return map_rows(
        docs, [text_col], QUALITY, measure, keep=docs.columns if keep is None else keep, into=into
    )


def too_short_or_repetitive(quality: str, min_words: int = 50, max_repeat_percent: int = 50):
    """Condition: fewer than `min_words` words, or too many words in repeated 3-word windows."""
    words = F.col(f"{quality}.n_words")
    return (words < min_words) | (
        100 * F.col(f"{quality}.n_repeat_words") > max_repeat_percent * words
    )


def acceptable(quality: str, max_covered_percent: int = 40, max_longest_percent: int = 30):
    """Condition: long repeats cover a limited share of the words, and so does the longest one."""
    words = F.col(f"{quality}.n_words")
    return (
        ~too_short_or_repetitive(quality)
        & (100 * F.col(f"{quality}.n_covered_words") <= max_covered_percent * words)
        & (100 * F.col(f"{quality}.longest_repeat") <= max_longest_percent * words)
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its counts, whether the base limits fail, and the verdict."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    measured = measure_repetition(docs, keep=["doc_id"])
    return measured.select(
        "doc_id",
        *(f"quality.{c}" for c in QUALITY.names[:5]),
        too_short_or_repetitive("quality").alias("base_failed"),
        acceptable("quality").alias("kept"),
        "quality.n_covered_words",
        "quality.longest_repeat",
    )
