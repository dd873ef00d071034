"""Find licence notices in texts by diagonal voting.

Every pair of neighbouring words of every document is joined by its hash to the places of the notice
templates. A match votes for a diagonal: the place in the document less the place in the template.
Votes are summed by diagonal, neighbouring diagonals are merged (a word more or less shifts the rest
of a notice by one), and the spans found are verified word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import emit_rows, fresh_name, map_rows
from landfall.llm.words import ALPHANUMERIC_LOWER, find_words, slices, window_hashes
from landfall.sources.tables import read_table

GRAM = 2

#: Names that count wherever their words stand in a row.
NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Notices that count when most of their words are found in order. At most 63 words each.
NOTICES = [
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
]
TEMPLATES = [*NAMES, *NOTICES]

GRAMS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("gram", T.LongType()),
    ]
)
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("name_starts", T.ArrayType(T.LongType())),
        T.StructField("names", T.ArrayType(T.StringType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("score", T.DoubleType()),
    ]
)


def _template_grams(spark: SparkSession) -> DataFrame:
    """(gram, template, place) of all templates; a few hundred rows."""
    (part,) = slices(pa.array([text for _, text in TEMPLATES], pa.string()))
    words = find_words(part, ALPHANUMERIC_LOWER)
    grams = window_hashes(words, GRAM).view(np.int64).tolist()
    rows = [
        (grams[k], t, int(k - a))
        for t, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]))
        for k in range(a, b - GRAM + 1)
    ]
    return spark.createDataFrame(rows, "gram long, template int, place int")


def _document_grams(doc_ids: pa.Array, texts: pa.Array) -> Iterator[dict]:
    ids = doc_ids.to_numpy()
    for part in slices(texts):
        words = find_words(part, ALPHANUMERIC_LOWER)
        grams = window_hashes(words, GRAM)
        text = words.text_of_word()
        at = np.flatnonzero(text[: len(grams)] == text[GRAM - 1 :]) if len(grams) else np.zeros(0, int)
        position = (at - words.first[text[at]]).astype(np.int32)
        yield {"doc_id": ids[part.first_row + text[at]], "position": position, "gram": grams[at].view(np.int64)}


def _spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, spans) with template, start and end of each merged diagonal."""
    with_id = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    grams = emit_rows(with_id.where("doc_id is not null"), ["doc_id", "text"], GRAMS, _document_grams)
    votes = grams.join(F.broadcast(_template_grams(docs.sparkSession)), "gram")
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    places = F.expr("bit_or(shiftleft(1L, place))")
    lines = votes.groupBy("doc_id", "template", diagonal).agg(
        places.alias("places"), F.min("position").alias("start"), (F.max("position") + GRAM).alias("end")
    )
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > 2, F.lit(True))
    # Names are found whole or not at all, so their diagonals are not merged.
    apart |= F.col("template") < len(NAMES)
    merged = (
        lines.withColumn("apart", apart.cast("int"))
        .withColumn("group", F.sum("apart").over(order))
        .groupBy("doc_id", "template", "group")
        .agg(F.bit_or("places").alias("places"), F.min("start").alias("start"), F.max("end").alias("end"))
    )
    sizes = F.array(*(F.lit(len(text.split()) - GRAM + 1) for _, text in TEMPLATES))
    needed = F.when(F.col("template") < len(NAMES), 1.0).otherwise(0.5) * sizes[F.col("template")]
    return (
        merged.where(F.bit_count("places") >= needed)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("template", "start", "end")).alias("spans"))
    )


def _likeness(there: list[str], wanted: list[str]) -> float:
    """Share of a notice's words that stand in order in the stretch most like it.

    The stretch is where most words lie on one diagonal, so that further words of the notice before or
    after it don't count against it.
    """
    places: dict[str, list[int]] = {}
    for place, word in enumerate(wanted):
        places.setdefault(word, []).append(place)
    votes = Counter(k - place for k, word in enumerate(there) for place in places.get(word, ()))
    if not votes:
        return 0.0
    near = max(votes, key=lambda d: (sum(votes[d + k] for k in range(-2, 3)), -d))
    slack = len(wanted) // 4 + 2
    stretch = there[max(0, near - slack) : max(0, near + len(wanted) + slack)]
    same = [m for m in SequenceMatcher(None, stretch, wanted, autojunk=False).get_matching_blocks() if m.size]
    length = same[-1].a + same[-1].size - same[0].a if same else 1
    return sum(m.size for m in same) / max(len(wanted), length)


def _verify(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
    counts, starts, names, labels, scores = [], [], [], [], []
    for part in slices(texts):
        words = find_words(part, ALPHANUMERIC_LOWER)
        counts.append(np.diff(words.first))
        for row, own in enumerate(spans.slice(part.first_row, len(part)).to_pylist()):
            found, called, seen, best = set(), set(), set(), 0.0
            for span in own or ():
                label, template = TEMPLATES[span["template"]]
                a, b = words.first[row] + span["start"], words.first[row] + span["end"]
                ranges = zip(words.starts[a:b].tolist(), words.ends[a:b].tolist())
                there = [ALPHANUMERIC_LOWER[part.data[i:j]].tobytes().decode() for i, j in ranges]
                wanted = template.split()
                if span["template"] < len(NAMES):
                    alike = float(there == wanted)
                    if alike:
                        found.add(span["start"])
                        called.add(label)
                else:
                    alike = _likeness(there, wanted)
                if alike >= 0.7:
                    seen.add(label)
                    best = max(best, alike)
            starts.append(sorted(found))
            names.append(sorted(called))
            labels.append(sorted(seen))
            scores.append(best)
    return {
        "n_words": np.concatenate(counts),
        "name_starts": pa.array(starts, pa.list_(pa.int64())),
        "names": pa.array(names, pa.list_(pa.string())),
        "labels": pa.array(labels, pa.list_(pa.string())),
        "score": pa.array(scores, pa.float64()),
    }


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    into: str = "license",
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into` of what is found in each text.

    `name_starts` lists the word places (from 0) where a licence name stands, `names` the labels of
    those names, `labels` those and the labels of notices, and `score` the share of the best match.
    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. NULL and empty
    texts have no words; rows without an id are returned without matches; rows that repeat an id
    should repeat its text. An empty table gives an empty result.
    """
    keep = docs.columns if keep is None else keep
    key, spans = fresh_name(docs, "licensed"), fresh_name(docs, "spans")
    found = _spans(docs, id_col, text_col).select(F.col("doc_id").alias(key), F.col("spans").alias(spans))
    joined = docs.join(found, docs[id_col].cast("long") == found[key], "left")
    return map_rows(joined, [text_col, spans], FOUND, _verify, keep=keep, into=into)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document: licence names with their places, all labels, and the score."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_licenses(docs, keep=["doc_id"])
    return found.select(
        "doc_id",
        "license.n_words",
        F.size("license.name_starts").cast("long").alias("n_base"),
        F.array_min("license.name_starts").alias("first_word"),
        F.array_max("license.name_starts").alias("last_word"),
        F.array_join("license.names", ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"),
        "license.score",
    )
