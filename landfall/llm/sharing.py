"""Which hashes of a document occur in other documents, without large groups.

Every row is (document id, position, hash). Before the shuffle each task settles what its own batch
already answers: documents whose hash also occurs in an earlier document of the batch are `known`
to share it, and only the batch's smallest document speaks for the hash. So a hash that a third of
all documents hold reaches its group once per batch, not once per document. Rows that are already
settled travel under a scattered key and cannot crowd a task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.words import mix

MARKS = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("known", T.BooleanType()),
    ]
)


def settle_in_batch(
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    earlier_only: bool,
    within: bool = False,
) -> dict[str, np.ndarray]:
    """Rows of `MARKS`: one for each hash of a document, at its first position.

    With `within`, a hash that a document holds twice is shared as well. Besides, `places` has how
    often the batch holds the hash, in the row that speaks for it, and 0 in the others.
    """
    order = np.lexsort((positions, doc_ids, hashes))
    h, d, p = hashes[order], doc_ids[order], positions[order]
    if not len(h):
        return {"key": h.view(np.int64), "doc_id": d, "position": p, "known": h.astype(bool), "places": p}
    new_hash = np.append(True, h[1:] != h[:-1])
    once = new_hash | np.append(True, d[1:] != d[:-1])
    places = np.diff(np.append(np.flatnonzero(new_hash), len(h)))
    h, d, p, new_hash = h[once], d[once], p[once], new_hash[once]
    begin = np.flatnonzero(new_hash)
    size = np.diff(np.append(begin, len(h)))
    first = np.repeat(d[begin], size)
    later = d != first
    known = later if earlier_only else np.repeat((places if within else size) > 1, size)
    scattered = mix(h + d.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    key = np.where(later, scattered, h).view(np.int64)
    held = np.where(later, 0, np.repeat(places, size))
    return {"key": key, "doc_id": d, "position": p.astype(np.int32), "known": known, "places": held}


def shared_positions(marks: DataFrame, earlier_only: bool) -> DataFrame:
    """(doc_id, positions): hashes that another document holds, or one with a smaller id."""
    group = Window.partitionBy("key")
    low, high = F.min("doc_id").over(group), F.max("doc_id").over(group)
    other = low < F.col("doc_id") if earlier_only else low < high
    return (
        marks.withColumn("other", other)
        .where("known or other")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("positions"))
    )


def same_hash_as_marked(hashes: np.ndarray, texts: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """True where a hash equals one at a marked place of the same text."""
    own = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.isin(own, own[marked])
