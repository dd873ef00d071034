"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Anchors are searched against all rows in blocks of bounded size. A block travels to the tasks, which
multiply it with their rows and keep the best few per anchor, so nothing but these few is shuffled. The
first pass finds each anchor's positives, the second the negatives inside each positive's score window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.residues import Residues, primes_for
from landfall.llm.rows import map_rows, stored
from landfall.session import scratch_path
from landfall.sources.tables import read_table

#: Bytes of anchors that travel to the tasks at once, and the largest score that is supported.
BLOCK_BYTES = 8 << 20
MAX_SCORE = 1 << 48
#: Anchors that a task multiplies with a batch at once.
TILE = 256
NONE = -(1 << 62)

PACKED = T.StructType([T.StructField("packed", T.BinaryType()), T.StructField("norm", T.DoubleType())])
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
FOUND_NAMES = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _pack(scale: int, width: int):
    def pack(vectors: pa.Array) -> dict[str, pa.Array]:
        size = np.asarray(vectors.value_lengths(), np.int64)
        row = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        whole = np.zeros((len(size), width))
        whole[row, place] = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
        norm = (whole**2).sum(1)
        # Larger ones are refused below, before anything reads their bytes.
        data = np.clip(whole, -(2.0**31), 2.0**31 - 1).astype("<i4")
        offsets = np.arange(len(size) + 1, dtype=np.int32) * (4 * width)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return {"packed": pa.BinaryArray.from_buffers(pa.binary(), len(size), buffers), "norm": norm}

    return pack


def _matrix(packed: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(len(packed), width).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `k` along the last axis: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :k]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _top_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """As `_best`, for many columns whose `ids` rise; fewer than `k` are filled with `NONE`."""
    n = scores.shape[1]
    if n > k:
        key = np.where(scores == NONE, NONE, scores * n + np.arange(n - 1, -1, -1))
        some = np.argpartition(key, n - k, axis=1)[:, n - k :]
        scores, found = np.take_along_axis(scores, some, 1), ids[some]
    else:
        found = np.broadcast_to(ids, scores.shape)
    short = max(0, k - n)
    return np.pad(scores, ((0, 0), (0, short)), constant_values=NONE), np.pad(found, ((0, 0), (0, short)))


class Anchors:
    """A block of anchors: ids, labels, vectors and, for the second pass, their positives."""

    def __init__(self, rows: list, width: int, primes: list[int]):
        self.ids = np.array([r.id for r in rows], np.int64)
        self.labels = np.array([r.label for r in rows], np.int64)
        self.packed, self.width, self.primes = b"".join(bytes(r.packed) for r in rows), width, primes
        self.positive_ids = self.positive_scores = None

    def residues(self) -> Residues:
        data = np.frombuffer(self.packed, "<i4").reshape(len(self.ids), self.width)
        return Residues(data.astype(np.int64), self.primes)

    def with_positives(self, rows: pa.Table, k: int) -> None:
        """Take (anchor_id, found_id, score) rows, `k` for an anchor at most."""
        shape = (len(self.ids), k)
        self.positive_ids, self.positive_scores = np.zeros(shape, np.int64), np.full(shape, NONE)
        order = np.argsort(self.ids)
        at = order[np.searchsorted(self.ids[order], np.asarray(rows["anchor_id"]))]
        by_anchor = np.argsort(at, kind="stable")
        at = at[by_anchor]
        turn = np.arange(len(at)) - np.searchsorted(at, at)
        self.positive_ids[at, turn] = np.asarray(rows["found_id"])[by_anchor]
        self.positive_scores[at, turn] = np.asarray(rows["score"])[by_anchor]


def _sorted_batches(batches: Iterator[pa.RecordBatch], anchors: Anchors):
    for batch in batches:
        if batch.num_rows:
            batch = batch.sort_by("id")
            rows = Residues(_matrix(batch["packed"], anchors.width), anchors.primes)
            yield np.asarray(batch["id"]), np.asarray(batch["label"]), rows


def _find_positives(anchors: Anchors, k: int):
    """Each task's best `k` rows with the label of each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = anchors.residues()
        scores, ids = np.full((len(anchors.ids), k), NONE), np.zeros((len(anchors.ids), k), np.int64)
        by_label = np.argsort(anchors.labels, kind="stable")
        bounds = np.flatnonzero(np.diff(anchors.labels[by_label])) + 1
        for row_ids, labels, rows in _sorted_batches(batches, anchors):
            for group in np.split(by_label, bounds):
                same = np.flatnonzero(labels == anchors.labels[group[0]])
                for some in np.split(group, range(TILE, len(group), TILE)) if len(same) else ():
                    tile = own.take(some).products(rows.take(same))
                    tile[anchors.ids[some][:, None] == row_ids[same]] = NONE
                    new = _top_of_tile(tile, row_ids[same], k)
                    scores[some], ids[some] = _best(
                        np.hstack([scores[some], new[0]]), np.hstack([ids[some], new[1]]), k
                    )
        anchor, turn = np.nonzero(scores != NONE)
        none = np.zeros(len(anchor), np.int64)
        columns = [anchors.ids[anchor], none, none, ids[anchor, turn], scores[anchor, turn]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), FOUND_NAMES)

    return run


def _find_negatives(anchors: Anchors, k: int, low: int, high: int):
    """Each task's best `k` rows of other labels inside the window of each positive.

    A window reaches from `low` to `high` percent of the positive's score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, positive = anchors.residues(), anchors.positive_scores
        real = positive != NONE
        least = np.where(real, -(-low * np.where(real, positive, 0) // 100), -NONE)
        most = np.where(real, high * np.where(real, positive, 0) // 100, NONE)
        shape = (*positive.shape, k)
        scores, ids = np.full(shape, NONE), np.zeros(shape, np.int64)
        for row_ids, labels, rows in _sorted_batches(batches, anchors):
            for begin in range(0, len(anchors.ids), TILE):
                some = slice(begin, begin + TILE)
                tile = own.take(some).products(rows)
                inside = (tile >= least[some].min(1)[:, None]) & (tile <= most[some].max(1)[:, None])
                anchor, column = np.nonzero(inside & (anchors.labels[some][:, None] != labels))
                found = tile[anchor, column]
                order = np.lexsort((column, -found, anchor))
                anchor, found, column = anchor[order], found[order], column[order]
                new = np.full((len(tile), *shape[1:]), NONE), np.zeros((len(tile), *shape[1:]), np.int64)
                for j in range(shape[1]):
                    fits = np.flatnonzero((found >= least[some][anchor, j]) & (found <= most[some][anchor, j]))
                    turn = np.arange(len(fits)) - np.searchsorted(anchor[fits], anchor[fits])
                    fits, turn = fits[turn < k], turn[turn < k]
                    new[0][anchor[fits], j, turn] = found[fits]
                    new[1][anchor[fits], j, turn] = row_ids[column[fits]]
                scores[some], ids[some] = _best(
                    np.concatenate([scores[some], new[0]], 2), np.concatenate([ids[some], new[1]], 2), k
                )
        anchor, j, turn = np.nonzero(scores != NONE)
        columns = [anchors.ids[anchor], anchors.positive_ids[anchor, j], positive[anchor, j]]
        columns += [ids[anchor, j, turn], scores[anchor, j, turn]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), FOUND_NAMES)

    return run


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Of what the tasks found, the best `k` per key, ranked."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _blocks(anchors: DataFrame, width: int) -> Iterator[list]:
    """Rows in lists of bounded size, fetched one partition at a time."""
    size, block = max(1, BLOCK_BYTES // (4 * width + 16)), []
    for row in anchors.toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are scaled and rounded down to whole numbers; a score is the exact inner product of two
    rows. An anchor's positives are its best other rows of the same label, and each gets the best rows
    of other labels whose score lies in the `window`, in percent of the positive's. Ties go to smaller
    ids. Rows without an id, label or vector, or with a missing or non-finite component, take no part.
    Shorter vectors count as if they ended in zeros. Of rows that repeat an id, the one with the
    smallest label and packed vector counts. An empty table gives an empty result. Vectors so large
    that scores could pass 2**48 raise a ValueError.
    """
    spark, vector = vectors.sparkSession, vectors[vector_col]
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    named = vectors.select(
        vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("long").alias("label"),
        vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where(vectors[id_col].isNotNull() & vectors[label_col].isNotNull() & F.coalesce(finite, F.lit(False)))
    width = max(1, named.agg(F.max(F.size("vector"))).first()[0] or 0)
    packed = map_rows(named, ["vector"], PACKED, _pack(scale, width), keep=["id", "label", "anchor"], into="row")
    # The product is the costly part, so rows are dealt to all cores, however few bytes they have.
    tasks = 2 * spark.sparkContext.defaultParallelism
    one = F.min(F.struct("label", "row.packed", "row.norm", "anchor")).alias("one")
    rows = stored(packed.repartition(tasks, "id").groupBy("id").agg(one).select("id", "one.*"), "vectors")
    largest = rows.agg(F.max("norm")).first()[0] or 0.0
    if largest > MAX_SCORE:
        raise ValueError(f"scores up to {largest:.3g} are too large to be mined exactly")
    primes = primes_for(int(largest))
    searched, path = rows.select("id", "label", "packed"), None
    for block in _blocks(rows.where("anchor").select("id", "label", "packed"), width):
        anchors = Anchors(block, width, primes)
        near = searched.mapInArrow(_find_positives(anchors, positives), FOUND)
        anchors.with_positives(_first(near, ["anchor_id"], positives).toArrow(), positives)
        near = searched.mapInArrow(_find_negatives(anchors, negatives, *window), FOUND)
        path = path or scratch_path(spark, "hard-negatives")
        _first(near, ["anchor_id", "positive_id"], negatives).select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path) if path else spark.createDataFrame([], RESULT)


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth row of the embeddings.

    Every seventh row first moves on to the next of the ten labels, so that rows of one label are not
    all alike.
    """
    table = read_table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table.withColumn("label", moved), F.col("vec_id") % 50 == 0)
