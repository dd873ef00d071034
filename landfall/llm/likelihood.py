"""Score documents with a language model over subword pieces.

A word's probability is the sum over all its segmentations into pieces of an existing vocabulary.
Piece probabilities start from the vocabulary's own ranks and are re-estimated from the expected use
of each piece in all training words. Words are gathered per block of documents: a word reaches the
count by word once per block, however often it occurs, and its score returns the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.lattice import Pieces, word_scores
from landfall.llm.rows import emit_rows, map_rows, stored
from landfall.llm.tokens import gather, rank_file_data, read_ranks
from landfall.llm.words import SPACED_LOWER, find_words, slices
from landfall.sources.tables import read_table

ROUNDS = 3
BLOCK_ROWS = 60_000
#: Blocks whose rows of one word meet in a task.
SHARE_BLOCKS = 16

OCCURRENCES = T.StructType(
    [
        T.StructField("word", T.BinaryType()),
        T.StructField("block", T.LongType()),
        T.StructField("train", T.LongType()),
        T.StructField("places", T.BinaryType()),
    ]
)
USE = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("used", T.DoubleType())])
WORD_SCORE = T.StructType([T.StructField("log_p", T.DoubleType())])
SCORES = "doc_id long, held_out boolean, n_words long, n_known long, base double, log_p double"


@cache
def _pieces(rank_data: bytes) -> Pieces:
    return Pieces(read_ranks(rank_data))


def _binary(values: list[bytes] | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values)]
    )


def _occurrences():
    """Per block of documents, each distinct word with the documents (by place) it occurs in.

    One more row lists the documents' ids and whether they are held out; its key starts with a space,
    which no word does, and differs by block.
    """
    calls = count()

    def rows(doc_ids: pa.Array, held_out: pa.Array, texts: pa.Array) -> Iterator[dict]:
        for begin in range(0, len(texts), BLOCK_ROWS):
            ids, held = doc_ids.slice(begin, BLOCK_ROWS), np.asarray(held_out.slice(begin, BLOCK_ROWS))
            block = TaskContext.get().partitionId() << 32 | next(calls)
            found = []
            for part in slices(texts.slice(begin, BLOCK_ROWS)):
                words = find_words(part, SPACED_LOWER)
                _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                size = (words.ends - words.starts)[first]
                spelled = gather(SPACED_LOWER[part.data], words.starts[first], size)
                found.append((words.hashes, part.first_row + words.text_of_word(), words.hashes[first], size, spelled))
            hashes, place, keys, sizes, spelled = map(np.concatenate, zip(*found))
            order = np.argsort(hashes, kind="stable")
            hashes, place = hashes[order], place[order].astype("<u2")
            begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
            bounds = np.append(begins, len(hashes))
            _, pick = np.unique(keys, return_index=True)  # in the order of the hashes, as above
            spelled = gather(spelled, (np.cumsum(sizes) - sizes)[pick], sizes[pick])
            trained = np.append(0, np.cumsum(~held[place]))
            n = len(begins)
            if n:
                yield {
                    "word": _binary(spelled, np.append(0, np.cumsum(sizes[pick]))),
                    "block": np.full(n, block),
                    "train": np.diff(trained[bounds]),
                    "places": _binary(place, bounds * 2),
                }
            about = np.asarray(ids.fill_null(0), "<i8").tobytes() + np.packbits([held, np.asarray(ids.is_valid())]).tobytes()
            yield {"word": [b" %d" % block], "block": [block], "train": [0], "places": [about]}

    return rows


def _spaced(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, each after a space: bytes, bounds, and which one each row has."""
    coded = words.dictionary_encode()
    texts = [b" " + w for w in coded.dictionary.to_pylist()]
    bounds = np.append(0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))))
    return np.frombuffer(b"".join(texts), np.uint8), bounds, np.asarray(coded.indices)


def _fit_pieces(counts: DataFrame, rank_data: bytes, n_texts: int, rounds: int) -> tuple[np.ndarray, float]:
    """Log probabilities of all pieces and of the end of a text, from (word, total) rows."""
    size = _pieces(rank_data).size
    log_p = -np.log(np.arange(size) + 10.0)  # ranks stand for falling frequency
    log_p -= np.logaddexp.reduce(log_p)
    end = 0.0
    for _ in range(rounds):

        def use(words: pa.Array, totals: pa.Array, log_p=log_p) -> Iterator[dict]:
            data, bounds, which = _spaced(words)
            counts = np.bincount(which, np.asarray(totals, float), minlength=len(bounds) - 1)
            used = word_scores(_pieces(rank_data), log_p, data, bounds, counts)[1]
            some = np.flatnonzero(used)
            yield {"piece": some.astype(np.int32), "used": used[some]}

        table = emit_rows(counts, ["word", "total"], USE, use).groupBy("piece").agg(F.sum("used").alias("used"))
        expected = np.full(size, 0.1)
        for piece, used in table.collect():
            expected[piece] += used
        whole = expected.sum() + n_texts + 0.5
        log_p, end = np.log(expected / whole), float(np.log((n_texts + 0.5) / whole))
    return log_p, end


def _with_totals(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of each block with their words' totals in all blocks, and (word, total).

    A common word has a row in every block, with all its places. These rows are dealt to as many
    shares as it takes for a share to hold about `SHARE_BLOCKS` of them; a word's total goes to the
    shares that have the word.
    """
    blocks = found.where(F.col("word").startswith(F.lit(b" "))).count()
    share = F.pmod(F.xxhash64("block"), F.lit(max(1, blocks // SHARE_BLOCKS))).alias("share")
    counts = found.groupBy("word").agg(F.sum("train").alias("total"), F.collect_set(share).alias("shares"))
    counts = stored(counts, "word-counts")
    totals = counts.select("word", "total", F.explode("shares").alias("share"))
    return found.select("*", share).join(totals, ["word", "share"]).drop("share", "train"), counts.drop("shares")


def _text_scores(table: pa.Table) -> pa.Table:
    """Sum up one block of documents."""
    own = np.asarray(table["about"])
    about = table.filter(pa.array(own))["places"][0].as_py()
    rows = table.filter(pa.array(~own))
    n = (len(about) * 8) // 66  # 8 bytes and two bits each
    while n * 8 + (2 * n + 7) // 8 < len(about):
        n += 1
    ids, flags = np.frombuffer(about[: 8 * n], "<i8"), np.unpackbits(np.frombuffer(about[8 * n :], np.uint8))
    places = rows["places"].combine_chunks() if rows.num_rows else pa.array([], pa.binary())
    size = np.asarray([len(p) for p in places.to_pylist()], np.int64) // 2
    place = np.frombuffer(b"".join(places.to_pylist()), "<u2")

    def summed(name: str) -> np.ndarray:
        return np.bincount(place, np.repeat(np.asarray(rows[name], float), size), minlength=n)

    return pa.table(
        {
            "doc_id": pa.array(ids, mask=flags[n : 2 * n] == 0),
            "held_out": flags[:n].astype(bool),
            "n_words": np.bincount(place, minlength=n),
            "n_known": summed("known").astype(np.int64),
            "base": summed("base"),
            "log_p": summed("log_p"),
        }
    )


def score_texts(
    docs: DataFrame, held_out: Column, rank_data: bytes, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS
) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row.

    Tokens are lower-cased runs without ASCII white space, then one end. Only rows that are not
    `held_out` are learnt from. `base_score` is a smoothed count of whole tokens, `score` the log10
    probability of the text under the piece model. NULL and empty texts are just an end. Repeated
    rows count as often as they occur. An empty table gives an empty result.
    """
    named = docs.select(
        docs[id_col].cast("long").alias("doc_id"), held_out.alias("held_out"), docs[text_col].alias("text")
    )
    n_texts = named.where("not held_out").count()
    found = emit_rows(named, ["doc_id", "held_out", "text"], OCCURRENCES, _occurrences())
    counted, counts = _with_totals(stored(found, "words"))
    known = counts.where("total > 0")
    n_words, n_distinct = known.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    tokens, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    log_p, end = _fit_pieces(known, rank_data, n_texts, rounds)

    def score(words: pa.Array) -> dict[str, np.ndarray]:
        data, bounds, which = _spaced(words)
        return {"log_p": word_scores(_pieces(rank_data), log_p, data, bounds)[0][which]}

    scored = map_rows(counted, ["word"], WORD_SCORE, score, keep=["word", "block", "places", "total"])
    rows = scored.select(
        "block",
        F.col("word").startswith(F.lit(b" ")).alias("about"),
        "places",
        (F.col("total") > 0).cast("double").alias("known"),
        F.log10(F.col("total") + 0.5).alias("base"),
        "log_p",
    )
    summed = rows.groupBy("block").applyInArrow(_text_scores, SCORES)
    n_tokens = F.col("n_words") + 1
    scale = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return summed.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(n_texts + 0.5)) - n_tokens * scale).alias("base_score"),
        ((F.col("log_p") + end) / float(np.log(10))).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Per document: token counts, the score of the counting model and that of the piece model."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    return score_texts(docs, held_out, rank_file_data())
