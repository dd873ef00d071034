"""Predict the language of texts: the family first, then the language within it.

Texts are counted by hashed byte trigrams of their letters. Linear support vector machines separate
each family from the others; within the chosen family one machine for every two languages votes.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import fresh_name, map_rows
from landfall.llm.svm import fit_svm, sigmoid
from landfall.llm.words import Texts, slices
from landfall.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 2048

#: Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "semitic": "ar he mt am",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi ur bn mr gu pa ne si",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

PREDICTED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

_LETTER = np.array([97 <= (b | 0x20) <= 122 or b >= 0x80 for b in range(256)])
_LOWER = np.array([(b | 0x20) if _LETTER[b] and b < 0x80 else b if b >= 0x80 else 0x20 for b in range(256)], np.uint32)


def trigram_shares(part: Texts) -> np.ndarray:
    """Per text, square roots of the shares of its hashed trigrams: rows of length one."""
    n = len(part)
    counts = np.zeros(n * BUCKETS)
    if len(part.data) > 2:
        letters = _LOWER[part.data]
        coded = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1)
        used = _LETTER[part.data]
        text = np.repeat(np.arange(n), np.diff(part.offsets))
        whole = (text[:-2] == text[2:]) & (used[:-2] | used[1:-1]) & (used[1:-1] | used[2:])
        cell = text[:-2][whole] * BUCKETS + (coded[whole] >> np.uint32(21))
        counts = np.bincount(cell, minlength=n * BUCKETS).astype(float)
    counts = counts.reshape(n, BUCKETS)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))).astype(np.float32)


class Model(NamedTuple):
    """Weights by family, and by pair of languages (positive for the first) within families."""

    families: dict[str, list[str]]
    by_family: np.ndarray
    by_pair: dict[tuple[str, str], np.ndarray]


def fit_languages(rows: np.ndarray, langs: np.ndarray) -> Model:
    """Fit all machines on labelled rows of `trigram_shares`."""
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    by_family = [fit_svm(rows, np.isin(langs, own)) for own in families.values()]
    by_pair = {}
    for own in families.values():
        for a, b in combinations(own, 2):
            here = (langs == a) | (langs == b)
            by_pair[a, b] = fit_svm(rows[here], langs[here] == a)
    return Model(families, np.array(by_family), by_pair)


def predict(model: Model, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each row; the score is the certainty of the weaker of both steps."""
    if not model.families:
        return np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
    margins = rows @ model.by_family[:, :-1].T + model.by_family[:, -1]
    family = margins.argmax(1)
    lang = np.empty(len(rows), object)
    score = sigmoid(4 * margins.max(1)) if len(model.families) > 1 else np.ones(len(rows))
    for f, own in enumerate(model.families.values()):
        here = np.flatnonzero(family == f)
        votes = np.zeros((len(here), len(own)))
        for a, b in combinations(range(len(own)), 2):
            weights = model.by_pair[own[a], own[b]]
            first = sigmoid(4 * (rows[here] @ weights[:-1] + weights[-1]))
            # A vote each; certainty only decides between equal numbers of votes.
            votes[:, a] += (first >= 0.5) + first / len(own) / 2
            votes[:, b] += (first < 0.5) + (1 - first) / len(own) / 2
            if len(own) == 2:
                score[here] = np.minimum(score[here], np.maximum(first, 1 - first))
        lang[here] = np.array(own, object)[votes.argmax(1)]
    return lang, score


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About `per_language` rows of each language, chosen by a hash, so always the same ones."""
    sizes = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), per_language / F.col("count"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    return labelled.join(F.broadcast(sizes), "lang").where(draw < share)


def train_languages(labelled: DataFrame, per_language: int = 1200) -> Model:
    """Fit on (doc_id, text, lang) rows with a language; at most about `per_language` of each."""
    row = T.StructType([T.StructField("shares", T.BinaryType())])

    def shares(texts: pa.Array) -> dict[str, pa.Array]:
        found = np.concatenate([trigram_shares(p) for p in slices(texts)])
        return {"shares": pa.array([r.astype(np.float16).tobytes() for r in found], pa.binary())}

    sample = _sample(labelled.where("lang is not null and text is not null"), per_language)
    found = map_rows(sample, ["text"], row, shares, keep=["lang"]).toPandas()
    rows = np.frombuffer(b"".join(found["shares"]), np.float16).reshape(-1, BUCKETS)
    return fit_languages(rows.astype(np.float32), found["lang"].to_numpy(object))


def predict_languages(
    docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None, into: str = "language"
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into`: lang and score.

    NULL texts, texts without a letter, and all texts if the model has seen no language, are `und`
    with score 0. Rows are judged one by one, so repeated rows get equal results.
    """

    def guess(texts: pa.Array, lettered: pa.Array) -> dict[str, pa.Array]:
        found = [predict(model, trigram_shares(part)) for part in slices(texts)]
        lang, score = (np.concatenate(x) for x in zip(*found))
        some = np.asarray(lettered.fill_null(False))
        return {
            "lang": pa.array(np.where(some, lang, UNDETERMINED), pa.string()),
            "score": np.where(some, score, 0.0).astype(float),
        }

    keep = docs.columns if keep is None else keep
    lettered = fresh_name(docs, "lettered")
    flagged = docs.withColumn(lettered, F.col(text_col).rlike(r"\p{L}"))
    return map_rows(flagged, [text_col, lettered], PREDICTED, guess, keep=keep, into=into)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out of training, its predicted language and the score."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = train_languages(docs.where(~held_out))
    found = predict_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
