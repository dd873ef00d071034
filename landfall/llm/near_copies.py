"""Near-copies: documents whose sets of word shingles overlap almost fully.

Signatures are circulant: one permutation scatters the shingles and a second one, shifted by one
more step for each coordinate, gives all minima. Documents that agree on a band of coordinates are
candidates, and every link is confirmed on the full shingle sets.

Large groups never turn into all their pairs. Documents with the same words in the same order, by
SHA-256, are one class; a task settles the copies in its own batch first, so that a class of copies
meets once per batch, not once per document. Each bucket
first compares its members with its smallest one only. Members that this leaves in different
components are then compared if they share one of their rarest shingles, as every linked pair must,
and a sketch of the signature screens those pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.components import connected_components
from landfall.llm.rows import fresh_name, map_rows, stored
from landfall.llm.words import SPACED_LOWER, Texts, find_words, mix, prefix_hashes, range_hashes, slices
from landfall.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
COORDINATES = BANDS * ROWS
SKETCH = [f"sketch_{i}" for i in range(COORDINATES // 32)]
#: Of the coordinates, how many two-bit residues may differ in a pair that is still compared in
#: full. At a similarity of 0.75 a quarter of the coordinates differ and 24 residues are expected
#: to; more than 64 have a chance below 1 in 10**13.
MAX_DIFFERENT = 64

SIGNATURE = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("speaker", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        *(T.StructField(c, T.LongType()) for c in SKETCH),
    ]
)
SHINGLES = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = x * np.uint32(0x9E3779B1)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x85EBCA77)
    x ^= x >> np.uint32(13)
    return x


def _shingles(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, text by text, and the number of shingles before each text."""
    words = find_words(part, SPACED_LOWER)
    size = np.diff(words.first)
    text = words.text_of_word()
    at = np.arange(len(text))
    begins = at[(at + SHINGLE_WORDS <= words.first[1:][text]) | (at == words.first[:-1][text])]
    ends = np.minimum(begins + SHINGLE_WORDS, words.first[1:][text[begins]])
    hashes = range_hashes(prefix_hashes(words.hashes), begins, ends)
    text = text[begins]
    own = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    again = np.zeros(len(own), bool)
    again[order[1:]] = own[order[1:]] == own[order[:-1]]
    hashes, text = hashes[~again], text[~again]
    return hashes, np.append(0, np.cumsum(np.bincount(text, minlength=len(size))))


def _signatures(part: Texts) -> dict[str, np.ndarray]:
    hashes, first = _shingles(part)
    n, count = len(part), np.diff(first)
    some = np.flatnonzero(count)
    begins = first[some]
    out = {name: np.zeros(n, np.uint64) for name in SKETCH}
    bands = np.zeros((n, BANDS), np.uint64)
    if len(some):
        scattered = _permute((hashes >> np.uint64(32)).astype(np.uint32))
        for k in range(COORDINATES):
            least = np.minimum.reduceat(_permute(scattered + np.uint32(k)), begins).astype(np.uint64)
            band = bands[some, k // ROWS]
            bands[some, k // ROWS] = mix(band + least + np.uint64(k + 1))
            out[SKETCH[k // 32]][some] |= (mix(least) & np.uint64(3)) << np.uint64(2 * (k % 32))
    return {"n_shingles": count, "bands": bands} | out


def _digests(part: Texts) -> list[bytes]:
    """SHA-256 of the words of each text, lower-cased and joined by single spaces."""
    data, bounds = part.data.tobytes(), part.offsets.tolist()
    words = (b" ".join(data[a:b].lower().split()) for a, b in zip(bounds, bounds[1:]))
    return [sha256(w).digest() for w in words]


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, set size, digest of the words, speaker, band hashes, sketch) per row.

    The speaker is the smallest id with the same words in the row's batch.
    """

    def sign(doc_ids: pa.Array, texts: pa.Array) -> dict[str, pa.Array]:
        digests = [d for part in slices(texts) for d in _digests(part)]
        speaker: dict[bytes, int] = {}
        for digest, doc_id in zip(digests, doc_ids.to_pylist()):
            if doc_id is not None:
                speaker[digest] = min(doc_id, speaker.get(digest, doc_id))
        parts = [_signatures(part) for part in slices(texts)]
        found = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
        bands = found.pop("bands").view(np.int64)
        out = {name: v.view(np.int64) for name, v in found.items()}
        offsets = np.arange(len(bands) + 1, dtype=np.int32) * BANDS
        out["bands"] = pa.ListArray.from_arrays(offsets, bands.ravel())
        out["digest"] = pa.array(digests, pa.binary())
        out["speaker"] = pa.array([speaker.get(d) for d in digests], pa.int64())
        return out

    named = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return map_rows(named, ["doc_id", "text"], SIGNATURE, sign, keep=["doc_id"])


def shingle_set(text: str | None) -> set[tuple[bytes, ...]]:
    """The full set: lower-cased 5-word shingles, or all words of a shorter text as one."""
    words = (text or "").encode().lower().split()
    if 0 < len(words) < SHINGLE_WORDS:
        return {tuple(words)}
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS))))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The rows of `pairs` whose documents a and b have `percent` of their full sets' union in common."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select(*pairs.columns, "text_a", "text_b")
    names, result = pairs.columns, pairs.schema

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, set()
        for batch in batches:
            linked = []
            for b, x, y in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b != last:
                    last, last_set = b, shingle_set(y.as_py())
                other = shingle_set(x.as_py())
                common = len(other & last_set)
                linked.append(100 * common >= percent * (len(other) + len(last_set) - common))
            yield batch.select(names).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(confirm, result)


def _differences(x: str, y: str):
    """How many two-bit residues differ between the sketches of two rows."""
    total = F.lit(0)
    for name in SKETCH:
        bits = F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}"))
        total += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return total


def _spelled(opened: DataFrame) -> DataFrame:
    """`opened` (doc_id, label, sketch, text) with the distinct shingle hashes of each text, stored."""

    def spell(texts: pa.Array) -> dict[str, pa.Array]:
        hashes, firsts = zip(*map(_shingles, slices(texts)))
        offsets = np.append(0, np.cumsum(np.concatenate([np.diff(f) for f in firsts]))).astype(np.int32)
        return {"shingles": pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))}

    keep = ["doc_id", "label", *SKETCH, "text"]
    return stored(map_rows(opened, ["text"], SHINGLES, spell, keep=keep), "shingles")


def _sharing_rare_shingles(spelled: DataFrame, percent: int, max_different: int | None) -> DataFrame:
    """Pairs (a, b) with unlike labels (low, high) that may be linked, of documents as `_spelled` gives.

    Put all shingles in one order, rarest first. The first shingle that two linked sets share comes
    early in both, or too few are left behind it. So no linked pair is missed, while the text that a
    large group of loosely similar documents has in common brings none of them together.
    """
    each = spelled.select("doc_id", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(
        F.count("*").alias("times"), (F.min("label") < F.max("label")).alias("crosses")
    )
    rarest_first = Window.partitionBy("doc_id").orderBy("times", "shingle")
    ranked = each.drop("label").join(often, "shingle").withColumn("before", F.row_number().over(rarest_first) - 1)
    # A set may lack this share of the union, or, as the smaller one of two, of both sizes together.
    early = ranked.where((F.col("crosses")) & (100 * F.col("before") <= (100 - percent) * F.col("size")))
    early = early.join(spelled.select("doc_id", "label", *SKETCH), "doc_id")
    smaller = early.where((100 + percent) * F.col("before") <= (100 - percent) * F.col("size"))
    enough_left = F.least(F.expr("x.size - x.before"), F.expr("y.size - y.before")) * (100 + percent) >= percent * (
        F.col("x.size") + F.col("y.size")
    )
    alike = F.lit(True) if max_different is None else _differences("x", "y") <= max_different
    return (
        smaller.alias("x")
        .join(early.alias("y"), F.expr("x.shingle = y.shingle and x.size <= y.size and x.label <> y.label"))
        .where(enough_left & alike)
        .select(
            F.least("x.doc_id", "y.doc_id").alias("a"),
            F.greatest("x.doc_id", "y.doc_id").alias("b"),
            F.least("x.label", "y.label").alias("low"),
            F.greatest("x.label", "y.label").alias("high"),
        )
        .distinct()
    )


def _classes(filled: DataFrame) -> DataFrame:
    """(speaker, class_id): the smallest id with the same words, for each batch's smallest one."""
    speakers = filled.where("doc_id = speaker").select("speaker", "digest").distinct()
    named = speakers.groupBy("digest").agg(F.min("speaker").alias("class_id"))
    return stored(speakers.join(named, "digest"), "classes")


def near_copy_groups(
    docs: DataFrame,
    percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_different: int | None = MAX_DIFFERENT,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row.

    Two documents are linked when at least `percent` of the union of their shingle sets is common;
    a component is everything reachable over links, named by its smallest id, which is the one kept.
    Empty and NULL texts have no shingles and link with nothing. Rows without an id stand alone, with
    a NULL component, and are kept. Rows that repeat an id are one document, with the links of each
    of its rows. An empty table gives an empty result. Sketches that differ in more than
    `max_different` residues save a comparison in full; with None every candidate is compared.
    """
    signed = stored(signatures(docs, id_col, text_col), "signatures")
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    texts = texts.where("doc_id is not null")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = _classes(filled)
    own = filled.select("doc_id", "speaker", "digest").join(classes, ["speaker", "digest"])
    own = own.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("class_id").alias("other_class"))
    own = stored(own, "class-of-document")
    heads = classes.where("speaker = class_id").select("speaker", "digest")
    firsts = filled.where("doc_id = speaker").join(heads, ["speaker", "digest"]).dropDuplicates(["speaker", "digest"])

    entries = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    members = stored(entries.join(buckets.where("n > 1"), "band").drop("n"), "members")
    star = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    star = star.distinct()
    # Rows with one id and different words tie their classes together.
    tied = own.where("class_id < other_class").select("doc_id")
    tied = filled.join(tied, "doc_id").select("doc_id", "speaker", "digest").join(classes, ["speaker", "digest"])
    tied = tied.where("class_id < doc_id").select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))
    links = stored(_confirmed(star, texts, percent).union(tied), "near_pairs")

    found = connected_components(links)
    labelled = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("label")
    )
    mixed = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    opened = labelled.join(mixed.where("low < high").select("band"), "band").select("doc_id", "label").distinct()
    opened = opened.join(firsts.select("doc_id", *SKETCH), "doc_id").join(texts, "doc_id").dropDuplicates(["doc_id"])
    spelled = _spelled(opened)
    cross = _sharing_rare_shingles(spelled, percent, max_different).join(star, ["a", "b"], "left_anti")
    # The new links join whole components, so only the components' names are followed from here.
    merged = connected_components(_confirmed(cross, spelled, percent).select("low", "high"))
    merged = merged.select(F.col("node").alias("label"), F.col("component").alias("whole"))
    groups = (
        own.select("doc_id", "class_id")
        .join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", F.coalesce("component", "class_id").alias("label"))
        .join(merged, "label", "left")
        .select("doc_id", F.coalesce("whole", "label").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-copies, with all its columns; see `near_copy_groups`.

    Of rows that repeat an id, the one whose text has the smallest hash stays. Rows without an id
    all stay.
    """
    key, turn = fresh_name(docs, "dropped"), fresh_name(docs, "turn")
    dropped = near_copy_groups(docs, id_col=id_col, text_col=text_col).where("not kept")
    dropped = dropped.select(F.col("doc_id").alias(key)).distinct()
    left = docs.join(dropped, docs[id_col].cast("long") == dropped[key], "left_anti").where(docs[id_col].isNotNull())
    by_id = Window.partitionBy(id_col).orderBy(F.xxhash64(text_col))
    numbered = left.withColumn(turn, F.row_number().over(by_id)).where(F.col(turn) == 1).drop(turn)
    return numbered.union(docs.where(docs[id_col].isNull()))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near-copies, and whether it is kept."""
    return near_copy_groups(read_table(spark, root, "documents").select("doc_id", "text"))
