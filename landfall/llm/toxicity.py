"""Score texts for toxicity by words that resemble insults.

Words are compared by a subsequence string kernel: they are alike when they share letter triples in
order, also with gaps, so an insult with inserted or doubled letters stays close to its plain form.
A support vector machine on Nystroem features (kernel values with landmarks) is trained on labelled
texts. A label says that a text is toxic, not where. So a first machine learns from whole texts; it
points at the worst word of each text, and the next machines learn from those words. Every text is
judged by a machine that did not learn from it, so that chance words don't confirm themselves.

Kernel values with all landmarks are linear in a word's letter triples, so the trained machine folds
into one table of triple weights, and every word of a text is scored. So are words that are spelled
with a mark or a space between their letters, after joining their pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import emit_rows, map_rows
from landfall.llm.svm import fit_svm, sigmoid
from landfall.llm.tokens import gather
from landfall.llm.words import ALPHANUMERIC_LOWER, SPACED, Texts, Words, find_words, slices
from landfall.sources.tables import read_table

DECAY = 0.6
#: Places of the second and third letter after the first; each skipped letter costs `DECAY`.
TRIPLES = [(i, j) for j in range(2, 6) for i in range(1, j)]
BUCKETS = 1 << 14
#: How fast the score rises around the decision margin.
SLOPE = 6.0
#: Parts of the labelled texts; each is judged by a machine that learnt from the others.
FOLDS = 3
#: How many of its worst words each labelled text puts forward.
PUT_FORWARD = 6
#: Words are learnt from if they have so many bytes; all are scored.
LEARNT_BYTES = (3, 64)

SCORED = T.StructType([T.StructField("score", T.DoubleType())])
SEEN = T.StructType([T.StructField("seen", T.BinaryType())])
WORST = T.StructType(
    [
        T.StructField("text_hash", T.LongType()),
        T.StructField("toxic", T.BooleanType()),
        T.StructField("word", T.BinaryType()),
        T.StructField("margin", T.DoubleType()),
    ]
)


class Model(NamedTuple):
    """Weight per hashed triple, the constant, and slope and offset of the final score."""

    triples: np.ndarray
    constant: float
    slope: float
    offset: float


def _triples(part: Texts):
    """For each kind of triple: bytes' buckets, which lie inside a word, their weight; and words.

    Word edges count as a letter, so that short words have triples too.
    """
    words = find_words(part, ALPHANUMERIC_LOWER)
    size = words.ends - words.starts
    # Words in a row, each between two edge marks.
    begins = np.cumsum(size + 2) - size - 2
    total = int(size.sum()) + 2 * len(size)
    spelled = np.full(total + 6, 1, np.uint32)
    at = np.repeat(words.starts - begins - 1, size) + np.repeat(begins + 1, size)
    inner = np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)
    spelled[np.repeat(begins + 1, size) + inner] = ALPHANUMERIC_LOWER[part.data[np.repeat(words.starts, size) + inner]]
    left = np.repeat(begins + size + 2, size + 2) - np.arange(total)  # letters to the word's end
    kinds = []
    for i, j in TRIPLES:
        code = spelled[:total] << 16 | spelled[i : total + i] << 8 | spelled[j : total + j]
        kinds.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(18), left > j, DECAY ** (j - 2)))
    return words, begins, kinds


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's triple vector if no triple repeats, from its number of letters."""
    squares = sum(np.maximum(0, sizes + 2 - j) * DECAY ** (2 * (j - 2)) for _, j in TRIPLES)
    return np.sqrt(np.maximum(squares, 1e-9))


def _word_margins(part: Texts, model: Model):
    words, begins, kinds = _triples(part)
    if not len(begins):
        return words, np.zeros(0)
    total = sum(np.where(inside, model.triples[bucket], 0) * weight for bucket, inside, weight in kinds)
    return words, np.add.reduceat(total, begins) / _norms(words.ends - words.starts) + model.constant


def _joined(part: Texts, words: Words) -> tuple[np.ndarray, Texts]:
    """Words written in pieces, joined, and the text of each.

    Pieces are joined across one and the same separator: a mark between pieces of any size, or white
    space between three or more single letters. The latter also count without the first letter,
    which can be a word of its own, as in "a b a d".
    """
    text, size = words.text_of_word(), words.ends - words.starts
    letters = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
    single = letters[words.ends] - letters[words.starts] == 1
    mark = part.data[words.ends[:-1]]
    blank = SPACED[mark] == 0
    blank &= mark != 0
    linked = (words.starts[1:] == words.ends[:-1] + 1) & (text[1:] == text[:-1])
    linked &= ~blank | (single[1:] & single[:-1])
    goes_on = linked[1:] & linked[:-1] & (mark[1:] == mark[:-1])
    first = np.flatnonzero(linked & ~np.append(False, goes_on)[: len(linked)])
    count = np.flatnonzero(linked & ~np.append(goes_on, False)[: len(linked)]) + 2 - first
    spaced = blank[first]
    later = spaced & (count > 3)
    whole = ~spaced | (count > 2)
    first, count = np.append(first[whole], first[later] + 1), np.append(count[whole], count[later] - 1)
    piece = gather(np.arange(len(size)), first, count)
    ends = np.append(0, np.cumsum(size[piece]))[np.append(0, np.cumsum(count))]
    return text[first], Texts(0, gather(part.data, words.starts[piece], size[piece]), ends)


def text_margins(part: Texts, model: Model) -> np.ndarray:
    """The largest margin of any word of each text, also of words in pieces; without words the constant."""
    words, margins = _word_margins(part, model)
    found = np.full(len(part), float(model.constant))
    some = np.flatnonzero(np.diff(words.first))
    if len(some):
        found[some] = np.maximum.reduceat(margins, words.first[some])
        text, joined = _joined(part, words)
        np.maximum.at(found, text, _word_margins(joined, model)[1])
    return found


def _worst_words(part: Texts, model: Model, most: int) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The `most` different words with the largest margins of each text: text, word and margin."""
    words, margins = _word_margins(part, model)
    if not len(margins):
        return np.zeros(0, int), [], margins
    text, joined = _joined(part, words)
    more, more_margins = _word_margins(joined, model)
    data = ALPHANUMERIC_LOWER[np.concatenate([part.data, joined.data])]
    starts = np.append(words.starts, more.starts + len(part.data))
    ends = np.append(words.ends, more.ends + len(part.data))
    found = pd.DataFrame({"text": np.append(words.text_of_word(), text), "hash": np.append(words.hashes, more.hashes)})
    found["margin"] = np.append(margins, more_margins)
    shortest, longest = LEARNT_BYTES
    found = found[(ends - starts >= shortest) & (ends - starts <= longest)].drop_duplicates(["text", "hash"])
    found = found.sort_values(["text", "margin", "hash"], ascending=[True, False, True]).groupby("text").head(most)
    spelled = [data[starts[i] : ends[i]].tobytes() for i in found.index]
    return found["text"].to_numpy(), spelled, found["margin"].to_numpy()


def _seen_triples(part: Texts) -> list[bytes]:
    """For each text, one bit per bucket: whether any of its words has such a triple."""
    rows = []
    for k in range(0, len(part), 64):
        offsets = part.offsets[k : k + 65]
        some = Texts(k, part.data[offsets[0] : offsets[-1]], offsets - offsets[0])
        words, _, kinds = _triples(some)
        text = np.repeat(words.text_of_word(), words.ends - words.starts + 2)
        seen = np.zeros((len(some), BUCKETS), bool)
        for bucket, inside, _ in kinds:
            seen[text[inside], bucket[inside]] = True
        rows += [row.tobytes() for row in np.packbits(seen, axis=1)]
    return rows


def _vectors(words: list[bytes]) -> np.ndarray:
    """Normalised triple vectors: their products are the kernel values."""
    rows = np.zeros((len(words), BUCKETS), np.float32)
    (part,) = slices(pa.array(words, pa.binary()), 1 << 40)
    _, begins, kinds = _triples(part)
    sizes = np.diff(part.offsets)
    row = np.repeat(np.arange(len(words)), sizes + 2)
    for bucket, inside, weight in kinds:
        np.add.at(rows, (row[inside], bucket[inside]), weight)
    return rows / _norms(sizes)[:, None].astype(np.float32)


def _threshold(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The margin that separates both labels with the fewest errors, each label counting alike."""
    order = np.argsort(margins, kind="stable")
    m, t = margins[order], toxic[order]
    missed = np.append(0, np.cumsum(t)) / max(1, t.sum())
    alarms = 1 - np.append(0, np.cumsum(~t)) / max(1, (~t).sum())
    best = np.flatnonzero(np.isclose(missed + alarms, (missed + alarms).min()))
    padded = np.concatenate([[m[0] - 1], m, [m[-1] + 1]])
    gaps = padded[best + 1] - padded[best]
    k = best[np.argmax(gaps)]
    return float(padded[k] + padded[k + 1]) / 2


def _evenly(rows: list, most: int) -> list:
    return rows[:: max(1, -(-len(rows) // most))]


def _nystroem(marks: np.ndarray, blocks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all rows, and the table that turns weights of features into weights of triples.

    Features are kernel values with the landmarks, whitened by the landmarks' own kernel.
    """
    values, axes = np.linalg.eigh((marks @ marks.T).astype(float))
    whiten = (axes / np.sqrt(np.maximum(values, 1e-3))).astype(np.float32)
    return np.concatenate([block @ marks.T @ whiten for block in blocks]), marks.T @ whiten


def _fit_texts(seen: np.ndarray, toxic: np.ndarray, fold: np.ndarray, landmarks: int) -> list[Model]:
    """For each fold, a machine trained on the whole texts of the others; rare triples count more."""

    def bits(rows: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(0, len(rows), 500):  # a few hundred texts at a time: the rows are long
            yield np.unpackbits(rows[k : k + 500], axis=1).astype(np.float32)

    texts_with = sum(block.sum(0) for block in bits(seen))
    rarity = np.log((1 + len(seen)) / (1 + texts_with)).astype(np.float32)

    def weighted(rows: np.ndarray) -> Iterator[np.ndarray]:
        for block in bits(rows):
            block *= rarity
            yield block / np.maximum(1e-6, np.linalg.norm(block, axis=1, keepdims=True))

    chosen = [i for label in (True, False) for i in _evenly(np.flatnonzero(toxic == label).tolist(), landmarks)]
    features, unfold = _nystroem(np.concatenate(list(weighted(seen[chosen]))), weighted(seen))
    machines = []
    for k in range(FOLDS):
        weights = fit_svm(features[fold != k], toxic[fold != k])
        machines.append(Model(rarity * (unfold @ weights[:-1]), 0.0, SLOPE, 0.0))
    return machines


def _fit_words(worst: pd.DataFrame, landmarks: int, confirmed: bool) -> Model:
    """A machine that tells the worst word of each toxic text from those of clean texts.

    What clean texts put forward as well is harmless. With `confirmed`, toxic texts whose worst word
    looks harmless are left out, if others remain: their label may be wrong, or rest on something else.
    """
    toxic = worst[worst["toxic"] & ~worst["word"].isin(worst["word"][~worst["toxic"]])]
    toxic = toxic.sort_values(["margin", "word"], ascending=[False, True]).drop_duplicates("text_hash")
    if confirmed and (toxic["margin"] > 0).any():
        toxic = toxic[toxic["margin"] > 0]
    insults, harmless = sorted(toxic["word"]), sorted(set(worst["word"][~worst["toxic"]]))
    if not insults or not harmless:
        return Model(np.zeros(BUCKETS, np.float32), 0.0, SLOPE, 0.0)
    marks = _vectors(_evenly(sorted(set(insults)), landmarks) + _evenly(harmless, landmarks))
    words = insults + harmless
    features, unfold = _nystroem(marks, (_vectors(words[k : k + 500]) for k in range(0, len(words), 500)))
    weights = fit_svm(features, np.arange(len(words)) < len(insults), steps=300)
    return Model(unfold @ weights[:-1], float(weights[-1]), SLOPE, 0.0)


def draw_labelled(labelled: DataFrame, per_class: int = 3000, seed: int = 0) -> DataFrame:
    """At most about `per_class` rows of each label, drawn by a hash of `doc_id`; labels other than 0 and 1 go."""
    labelled = labelled.where("toxic in (0, 1)")
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(f"toxicity sample {seed}")), F.lit(1_000_000)) / 1_000_000
    toxic, clean = (per_class / max(1, sizes.get(label, 0)) for label in (1, 0))
    return labelled.where(draw < F.when(F.col("toxic") == 1, toxic).otherwise(clean))


def _worst_of(texts: DataFrame, machines: list[Model]) -> pd.DataFrame:
    """The worst words of labelled texts, each text judged by the machine of its fold."""

    def worst(toxic: pa.Array, text_hash: pa.Array, texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        toxic, text_hash = np.asarray(toxic) == 1, np.asarray(text_hash)
        for k, machine in enumerate(machines):
            own = np.flatnonzero(text_hash % FOLDS == k)
            for part in slices(texts.take(pa.array(own))):
                text, words, margins = _worst_words(part, machine, PUT_FORWARD)
                row = own[part.first_row + text]
                yield {"text_hash": text_hash[row], "toxic": toxic[row], "word": words, "margin": margins}

    found = emit_rows(texts, ["toxic", "text_hash", "text"], WORST, worst).toPandas()
    return found.assign(word=found["word"].map(bytes), toxic=found["toxic"].astype(bool))


def train_toxicity(
    labelled: DataFrame, per_class: int = 3000, landmarks: int = 300, seed: int = 0, rounds: int = 2
) -> Model | None:
    """Fit on (doc_id, text, toxic) rows; at most about `per_class` of each label are used.

    `landmarks` is the number of texts, and later of words, of each label that others are compared
    with. The worst word of each text is chosen `rounds` times, by ever better machines. NULL texts
    are left out. None if no text of either label has a word.
    """
    texts = draw_labelled(labelled.where("text is not null"), per_class, seed)
    texts = texts.select("toxic", F.xxhash64("text").alias("text_hash"), "text").cache()

    def seen(texts: pa.Array) -> dict[str, pa.Array]:
        return {"seen": pa.array([row for part in slices(texts) for row in _seen_triples(part)], pa.binary())}

    rows = map_rows(texts, ["text"], SEEN, seen, keep=["toxic", "text_hash"]).toPandas()
    rows = rows.assign(seen=rows["seen"].map(bytes)).sort_values(["seen", "toxic"])
    toxic = rows["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        texts.unpersist()
        return None
    bits = np.frombuffer(b"".join(rows["seen"]), np.uint8).reshape(len(rows), -1)
    machines = _fit_texts(bits, toxic, rows["text_hash"].to_numpy() % FOLDS, landmarks)
    worst = _worst_of(texts, machines)
    for k in range(1, rounds):
        machines = [_fit_words(worst[worst["text_hash"] % FOLDS != f], landmarks, k > 1) for f in range(FOLDS)]
        # Words of clean texts stay harmless; those of toxic texts are chosen anew.
        worst = pd.concat([worst[~worst["toxic"]], _worst_of(texts, machines)])
    model = _fit_words(worst, landmarks, rounds > 1)

    def margins(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": np.concatenate([text_margins(part, model) for part in slices(texts)])}

    found = map_rows(texts, ["text"], SCORED, margins, keep=["toxic"]).toPandas()
    texts.unpersist()
    if not model.triples.any():
        return None
    return model._replace(offset=_threshold(found["score"].to_numpy(), found["toxic"].to_numpy() == 1))


def score_toxicity(
    docs: DataFrame, model: Model | None, text_col: str = "text", keep: list[str] | None = None, into: str = "toxicity"
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into` with `score`, 0 to 1.

    The score is that of the most insulting word. Texts without words, NULL included, get the low
    score of a word unlike any insult; without a model every score is 0. Rows are scored one by one.
    """

    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        if model is None:
            return {"score": np.zeros(len(texts))}
        margins = np.concatenate([text_margins(part, model) for part in slices(texts)])
        return {"score": sigmoid(model.slope * (margins - model.offset))}

    return map_rows(docs, [text_col], SCORED, score, docs.columns if keep is None else keep, into)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out of training, its toxicity score, and the decision."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    # The labels are drawn before they meet the texts: few enough to send to every task.
    drawn = draw_labelled(labels.where(~held_out).distinct())
    model = train_toxicity(docs.join(F.broadcast(drawn), "doc_id"))
    score = F.col("toxicity.score")
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )
