"""Remove byte strings that occur more than once anywhere in a collection.

Each window of `length` bytes is assigned to the least hashed gram inside it, its anchor, which
depends on the window's bytes alone. So equal windows have equal anchors at the same offset, and only
windows whose anchor occurs twice need a closer look. Their surroundings are brought together by
anchor, and there the windows are sorted as suffixes. Two suffixes are compared by the hashes of their
prefixes: a binary search finds how far they agree, and the next byte decides. Neighbours in sorted
order that agree over a whole window are repeats, which is verified byte by byte.

An anchor inside a very common line has as many surroundings as there are documents with that line.
The windows of such crowded anchors are brought together by their own hash instead, once per batch,
so no task gets all of them; two windows count as equal there if two independent 64-bit hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import emit_rows, fresh_name, map_rows, stored
from landfall.llm.sharing import MARKS, same_hash_as_marked, settle_in_batch
from landfall.llm.tokens import binary_array, gather
from landfall.llm.words import BYTE_VALUES, SLICE_BYTES, Texts, mix, prefix_hashes, range_hashes, slices
from landfall.sources.tables import read_table

ANCHORS = T.StructType([*MARKS, T.StructField("places", T.LongType())])
#: A row with the anchor `ALONE` is one window: its key is the window's hash, its bytes a second hash.
ALONE = -1
#: Multiplier of `_gram_hashes`: odd, so that no value loses its influence.
GRAM_BASE = 0xD6E8FEB86659FD93
SECOND_VALUES = mix(BYTE_VALUES + np.uint64(1))
SURROUNDINGS = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("windows", T.IntegerType()),
        T.StructField("anchor", T.IntegerType()),
        T.StructField("known", T.BooleanType()),
        T.StructField("bytes", T.BinaryType()),
    ]
)
RUNS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
    ]
)
KEPT = T.StructType(
    [
        T.StructField("bytes", T.BinaryType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
    ]
)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each `width` consecutive values: prefix and suffix minima of blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` values from each place on, modulo 2**64.

    The hashes of two neighbouring grams make that of the gram they form, so the size doubles with
    each step. Different grams may share a hash: good enough to choose places by, not to tell equality.
    """
    hashes, width = values, 1
    for digit in f"{size:b}"[1:]:
        hashes = hashes[:-width] * np.uint64(pow(GRAM_BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
        if digit == "1":
            hashes = hashes[:-1] * np.uint64(GRAM_BASE) + values[width:]
            width += 1
    return hashes


def _anchors(part: Texts, length: int):
    """Runs of windows with one anchor: text, first window, number of windows, anchor, its hash."""
    gram = length // 6 + 1
    n, none = len(part.data), np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none, none.astype(np.uint64)
    grams = _gram_hashes(BYTE_VALUES[part.data], gram)
    low = np.uint64((1 << n.bit_length()) - 1)
    placed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    least = _sliding_least(placed, length - gram + 1)
    inside = np.zeros(n + 1, np.int8)
    size = np.diff(part.offsets)
    long = size >= length
    np.add.at(inside, part.offsets[:-1][long], 1)
    np.add.at(inside, part.offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)[: len(least)]
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])))
    count = np.diff(np.append(first, len(least)))
    # An anchor is inside its windows, so a run never goes on into the next text.
    own = inside[first] > 0
    first, count = first[own], count[own]
    anchor = (least[first] & low).astype(np.int64)
    text = np.searchsorted(part.offsets, first, "right") - 1
    return text, first, count, anchor, grams[anchor]


def _mark(length: int):
    def rows(doc_ids: pa.Array, texts: pa.Array) -> Iterator[dict]:
        ids, found = doc_ids.to_numpy(), []
        for part in slices(texts):
            text, _, _, anchor, hashes = _anchors(part, length)
            found.append((hashes, ids[part.first_row + text], anchor - part.offsets[text]))
        yield settle_in_batch(*map(np.concatenate, zip(*found)), earlier_only=False, within=True)

    return rows


def _shared_anchors(anchors: DataFrame, crowd: int) -> DataFrame:
    """(doc_id, positions, crowded): places of anchors that occur twice, and the hashes of crowded ones.

    Each hash that occurs more than `crowd` times is listed with one of its documents.
    """
    group = Window.partitionBy("key")
    low, high = F.min("doc_id").over(group), F.max("doc_id").over(group)
    speaks = (F.sum("places").over(group) > crowd) & (F.col("doc_id") == low)
    return (
        anchors.select("*", (low < high).alias("other"), F.when(speaks, F.col("key")).alias("crowded"))
        .where("known or other")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("positions"), F.collect_set("crowded").alias("crowded"))
    )


def _whole(texts: pa.Array) -> Texts:
    """All texts, at least one, in one run."""
    return next(slices(texts, texts.nbytes))


def _ranges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each range, from flags of the places that begin one."""
    return np.flatnonzero(edges), np.flatnonzero(np.append(edges[1:], True)[: len(edges)])


def _single_windows(length: int, doc, start, count, spelled) -> Iterator[dict]:
    """`SURROUNDINGS` of each distinct window of some runs, and the runs of windows that repeat here."""
    row = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    place = step + np.repeat(np.cumsum(count + length - 1) - (count + length - 1), count)
    one, two = (
        range_hashes(prefix_hashes(values[spelled]), place, place + length) for values in (BYTE_VALUES, SECOND_VALUES)
    )
    order = np.lexsort((two, one))
    new = np.append(True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0))
    begin = np.flatnonzero(new)
    times = np.diff(np.append(begin, len(order)))
    sent = order[begin]
    yield {
        "key": one[sent].view(np.int64),
        "doc_id": doc[row[sent]],
        "start": (start[row] + step)[sent].astype(np.int32),
        "windows": np.ones(len(sent), np.int32),
        "anchor": np.full(len(sent), ALONE, np.int32),
        "known": np.zeros(len(sent), bool),
        "bytes": binary_array(two[sent].view(np.uint8), 8 * np.arange(len(sent) + 1)),
    }
    again = np.sort(order[np.repeat(times > 1, times)])
    head, tail = _ranges(np.append(True, (np.diff(again) != 1) | (np.diff(row[again]) != 0))[: len(again)])
    head, tail = again[head], again[tail]
    yield {
        "key": mix(one[head] + head.astype(np.uint64)).view(np.int64),
        "doc_id": doc[row[head]],
        "start": (start[row] + step)[head].astype(np.int32),
        "windows": (tail - head + 1).astype(np.int32),
        "anchor": np.zeros(len(head), np.int32),
        "known": np.ones(len(head), bool),
        "bytes": binary_array(np.zeros(0, np.uint8), np.zeros(len(head) + 1, np.int64)),
    }


def _surroundings(length: int, crowded: np.ndarray):
    """For each run of windows with a shared anchor, the bytes under its windows.

    Runs that are alike over all their bytes are settled here; one of them still goes out, with its
    bytes, for the other batches to find. Runs of `crowded` anchors go out window by window.
    """

    def rows(doc_ids: pa.Array, texts: pa.Array, shared: pa.Array) -> Iterator[dict]:
        some = shared.is_valid()
        texts, shared = texts.filter(some), shared.filter(some)
        if not len(texts):
            return
        ids, found, spelled = doc_ids.filter(some).to_numpy(), [], []
        for part in slices(texts):
            text, first, count, anchor, hashes = _anchors(part, length)
            own = shared.slice(part.first_row, len(part))
            places = np.repeat(part.offsets[:-1], np.asarray(own.value_lengths())) + np.asarray(own.flatten(), np.int64)
            here = same_hash_as_marked(hashes, text, np.isin(anchor, places))
            text, first, count, anchor, hashes = (x[here] for x in (text, first, count, anchor, hashes))
            size = count + length - 1
            spelled.append(binary_array(gather(part.data, first, size), np.append(0, np.cumsum(size))))
            found.append((hashes, ids[part.first_row + text], first - part.offsets[text], count, anchor - first))
        key, doc, start, count, anchor = map(np.concatenate, zip(*found))
        spelled = pa.chunked_array(spelled)
        alike = np.concatenate([np.asarray(c.indices) for c in spelled.dictionary_encode().chunks])
        _, one, times = np.unique(alike, return_index=True, return_counts=True)
        sent = np.zeros(len(key), bool)
        sent[one] = True
        scattered = mix(key + np.arange(len(key), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        apart, known = np.isin(key, crowded), times[alike] > 1
        single = np.flatnonzero(sent & apart)
        sent &= ~apart
        out = sent | known
        kept = pc.if_else(pa.array(sent[out]), spelled.filter(pa.array(out)), b"")
        yield {
            "key": np.where(sent, key, scattered).view(np.int64)[out],
            "doc_id": doc[out],
            "start": start[out].astype(np.int32),
            "windows": count[out].astype(np.int32),
            "anchor": anchor[out].astype(np.int32),
            "known": known[out],
            "bytes": kept.combine_chunks(),
        }
        # Runs of one anchor side by side, so that most equal windows meet here.
        single = single[np.argsort(key[single], kind="stable")]
        piece = np.cumsum(count[single] + length - 1) // SLICE_BYTES
        for some in np.split(single, np.flatnonzero(np.diff(piece)) + 1) if len(single) else ():
            yield from _single_windows(length, doc[some], start[some], count[some], _whole(spelled.take(some)).data)

    return rows


class Suffixes:
    """Compares and sorts the suffixes at `places` of a text, up to a length, by hashes of their prefixes."""

    def __init__(self, data: np.ndarray, length: int, places: np.ndarray):
        self.data, self.length, self.sums = data, length, prefix_hashes(BYTE_VALUES[data])
        self.hashes = np.zeros(len(data), np.uint64)
        self.hashes[places] = range_hashes(self.sums, places, places + length)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at `a` and `b` have in common, by binary search."""
        size = np.full(len(a), self.length)
        left = np.flatnonzero(self.hashes[a] != self.hashes[b])
        a, b = a[left], b[left]
        low, high = np.zeros(len(left), np.int64), np.full(len(left), self.length)
        for _ in range(int(self.length).bit_length()):  # equal up to low, different at high
            middle = (low + high) // 2
            equal = range_hashes(self.sums, a, a + middle) == range_hashes(self.sums, b, b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle)
        size[left] = low
        return size

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix at `a` sorts before, with or after the one at `b`."""
        size = self.common(a, b)
        end = len(self.data) - 1
        order = np.sign(self.data[np.minimum(a + size, end)].astype(int) - self.data[np.minimum(b + size, end)])
        return np.where(size == self.length, 0, order)

    def sort(self, places: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes at `places` within each class; classes start at `begins`.

        Runs of doubling width are merged in all classes at once: an element moves on by the number
        of elements of the neighbouring run that sort before it, found by binary search.
        """
        sizes = np.diff(np.append(begins, len(places)))
        base, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
        rank, width = np.arange(len(places)) - base, 1
        places = places.copy()
        while width < sizes.max(initial=0):
            moving = np.flatnonzero((rank // (2 * width) * 2 * width + width) < size)
            own, start = rank[moving], base[moving]
            second = own // width % 2 == 1
            other = np.where(second, own // width * width - width, own // width * width + width)
            low, high = np.zeros(len(own), np.int64), np.minimum(width, size[moving] - other)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                sign = self.before(places[start[open_] + other[open_] + middle], places[moving[open_]])
                less = np.where(second[open_], sign <= 0, sign < 0)
                low[open_[less]] = middle[less] + 1
                high[open_[~less]] = middle[~less]
            to = start + np.where(second, own - width, own) + low
            places[to] = places[moving]
            width *= 2
        return places

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the windows at `a` and `b` are the same bytes; `a` rises.

        A pair that is one byte further on than the pair before only adds its last byte. If any byte
        differs, a hash has collided and all pairs are compared in full.
        """
        goes_on = np.append(False, (np.diff(a) == 1) & (np.diff(b) == 1))[: len(a)]
        last = self.data[a + self.length - 1] == self.data[b + self.length - 1]
        if last.all() and self._same(a[~goes_on], b[~goes_on]).all():
            return last
        return self._same(a, b)

    def _same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = np.ones(len(a), bool)
        step = max(1, (1 << 20) // self.length)
        reach = np.arange(self.length)
        for k in range(0, len(a), step):
            x, y = a[k : k + step, None] + reach, b[k : k + step, None] + reach
            same[k : k + step] = (self.data[x] == self.data[y]).all(1)
        return same


def _repeated_runs(rows: pa.Table, length: int) -> dict[str, np.ndarray]:
    """`RUNS` of repeated windows among whole groups of surroundings."""
    key, doc, start, count, anchor, known = (np.asarray(rows[c]) for c in SURROUNDINGS.names[:6])
    _, spelled, bounds = _whole(rows["bytes"])
    begins, sizes = bounds[:-1], np.diff(bounds)
    out = [(doc[known], start[known], start[known] + count[known])]
    single = np.flatnonzero(anchor == ALONE)
    if len(single):
        second = gather(spelled, begins[single], sizes[single]).view(np.uint64)
        order = np.lexsort((second, key[single]))
        single, second = single[order], second[order]
        alike = (key[single][1:] == key[single][:-1]) & (second[1:] == second[:-1])
        single = single[np.append(False, alike) | np.append(alike, False)]
        out.append((doc[single], start[single], start[single] + 1))
    full = np.flatnonzero((sizes > 0) & (anchor != ALONE))
    row = np.repeat(full, count[full])
    step = np.arange(len(row)) - np.repeat(np.cumsum(count[full]) - count[full], count[full])
    place, offset = begins[row] + step, step - anchor[row]
    # One class holds the windows with the same anchor at the same offset. Only windows whose hash
    # occurs twice in a class can be repeats; the others need no place in the order.
    suffixes = Suffixes(spelled, length, place)
    classed = key[row].view(np.uint64) + offset.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    classed = mix(classed ^ suffixes.hashes[place])
    by_hash = np.argsort(classed)
    alike = classed[by_hash][1:] == classed[by_hash][:-1]
    twice = np.sort(by_hash[np.append(False, alike)[: len(row)] | np.append(alike, False)[: len(row)]])
    row, step, place, offset = row[twice], step[twice], place[twice], offset[twice]
    order = np.lexsort((offset, key[row]))
    row, step, place = row[order], step[order], place[order]
    new = np.append(True, (key[row][1:] != key[row][:-1]) | (offset[order][1:] != offset[order][:-1]))[: len(row)]
    first = np.flatnonzero(new)
    several = np.repeat(np.diff(np.append(first, len(row))) > 1, np.diff(np.append(first, len(row))))
    place, new = place[several], new[several]
    if len(place):
        place = suffixes.sort(place, np.flatnonzero(new))
        near = np.flatnonzero(~new[1:])
        near = near[suffixes.hashes[place[near]] == suffixes.hashes[place[near + 1]]]
        one, two = place[near], place[near + 1]
        rising = np.argsort(one)
        one, two = one[rising], two[rising]
        same = suffixes.equal(one, two)
        repeated = np.zeros(len(spelled), bool)
        repeated[one[same]] = repeated[two[same]] = True
        hit = np.flatnonzero(repeated)
        owner = np.searchsorted(begins[full], hit, "right") - 1
        at = start[full][owner] + hit - begins[full][owner]
        edge = np.append(True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1))[: len(hit)]
        head, tail = np.flatnonzero(edge), np.flatnonzero(np.append(edge[1:], True)[: len(hit)])
        out.append((doc[full][owner[head]], at[head], at[tail] + 1))
    doc, begin, end = map(np.concatenate, zip(*out))
    return {"doc_id": doc, "begin": begin.astype(np.int32), "end": end.astype(np.int32)}


def _by_whole_groups(length: int):
    """Handles batches sorted by key; a group that goes on in the next batch waits for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.asarray(batch["key"])
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (waiting and last != keys[-1]):
                yield from found(waiting + [batch.slice(0, cut)])
                waiting = []
            waiting.append(batch.slice(cut))
            last = keys[-1]
        if waiting:
            yield from found(waiting)

    def found(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Groups go through in pieces of about a slice, whose arrays stay in the processor's cache.
        rows = pa.Table.from_batches(parts)
        keys, size = np.asarray(rows["key"]), np.asarray(pc.binary_length(rows["bytes"]), np.int64)
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        piece = (np.cumsum(size) - size)[begins] // SLICE_BYTES
        begins = begins[np.append(True, piece[1:] != piece[:-1])]
        for begin, end in zip(begins, np.append(begins[1:], len(keys))):
            runs = _repeated_runs(rows.slice(begin, end - begin), length)
            yield pa.RecordBatch.from_arrays([pa.array(runs[n]) for n in RUNS.names], RUNS.names)

    return run


def _cut(length: int):
    def cut(texts: pa.Array, runs: pa.Array) -> dict[str, pa.Array]:
        kept, total, removed, spans = [], [], [], []
        for part in slices(texts):
            own = runs.slice(part.first_row, len(part))
            base = np.repeat(part.offsets[:-1], np.asarray(own.value_lengths().fill_null(0)))
            listed, edge = own.flatten(), np.zeros(len(part.data) + 1, np.int64)
            np.add.at(edge, base + np.asarray(listed.field("begin"), np.int64), 1)
            np.add.at(edge, base + np.asarray(listed.field("end"), np.int64) + length - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            before = np.append(0, np.cumsum(gone))
            heads = gone & ~np.append(False, gone[:-1])[: len(gone)]
            inner = part.offsets[:-1][part.offsets[:-1] < len(gone)]
            heads[inner] = gone[inner]
            total.append(np.diff(part.offsets))
            removed.append(np.diff(before[part.offsets]))
            spans.append(np.diff(np.append(0, np.cumsum(heads))[part.offsets]))
            kept.append(binary_array(part.data[~gone], part.offsets - before[part.offsets]))
        return {
            "bytes": pa.concat_arrays(kept),
            "n_bytes": np.concatenate(total),
            "n_removed": np.concatenate(removed),
            "n_spans": np.concatenate(spans),
        }

    return cut


def cut_repeated_strings(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    into: str = "cut",
    crowd: int = 1000,
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into`: bytes, n_bytes, n_removed, n_spans.

    `bytes` are the text's UTF-8 bytes without those covered by a `length`-byte string that also
    starts anywhere else, in the same text too; all copies go, judged on the input. A cut can split a
    character, so the result is binary. NULL counts as empty. Rows without an id are returned uncut
    and cut nothing. Rows that repeat an id should not occur: equal ones cut each other.

    Anchors that occur more than `crowd` times are spread over the tasks. It bounds a task's memory
    and changes no result. The list of their hashes passes through the driver: 8 bytes for each, and
    at most one for every `crowd` places in the texts.
    """
    keep = docs.columns if keep is None else keep
    with_id = docs.where(docs[id_col].isNotNull())
    anchors = emit_rows(with_id, [id_col, text_col], ANCHORS, _mark(length))
    shared = stored(_shared_anchors(anchors, crowd), "shared-anchors")
    crowded = shared.select(F.explode("crowded").alias("key")).distinct().toPandas()["key"].to_numpy(np.int64)
    spot, key = fresh_name(docs, "found_at"), fresh_name(docs, "found_in")

    def joined(found: DataFrame) -> DataFrame:
        # Both joins shuffle the documents alike, so Spark does it once.
        found = found.toDF(key, spot)
        return docs.join(found, docs[id_col] == found[key], "left")

    near = emit_rows(
        joined(shared.select("doc_id", "positions")),
        [id_col, text_col, spot],
        SURROUNDINGS,
        _surroundings(length, crowded.view(np.uint64)),
    )
    runs = near.repartition("key").sortWithinPartitions("key").mapInArrow(_by_whole_groups(length), RUNS)
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))
    return map_rows(joined(listed), [text_col, spot], KEPT, _cut(length), keep, into)


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes removed with repeated 200-byte strings, spans, and a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = cut_repeated_strings(docs, keep=["doc_id"])
    return cut.select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.bytes", 256).alias("kept_sha256")
    )
