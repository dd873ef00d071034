"""Byte-level BPE: texts to token ids and back.

Ids equal those of the tiktoken library for the same rank file and split pattern. Each pre-token
is looked up in two tiers: a minimal perfect hash resolves pre-tokens that are whole vocabulary
entries, and the others are merged with a heap over a linked list of their bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Callable
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import map_rows
from landfall.llm.words import (
    BYTE_VALUES,
    Texts,
    mix,
    prefix_hashes,
    range_hashes,
    slices,
)
from landfall.sources.tables import read_table

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Chunks of text, and pre-tokens, whose ids a worker remembers.
REMEMBERED = 120_000

ENCODED = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])
DECODED = T.StructType([T.StructField("text", T.BinaryType())])


def _hash_all(items: list[bytes]) -> np.ndarray:
    bounds = np.append(0, np.cumsum(np.fromiter(map(len, items), np.int64, len(items))))
    sums = prefix_hashes(BYTE_VALUES[np.frombuffer(b"".join(items), np.uint8)])
    return range_hashes(sums, bounds[:-1], bounds[1:])


class PerfectHash:
    """Minimal perfect hash: n distinct 64-bit keys to the numbers 0 to n - 1, each used once.

    Keys fall into small buckets; from the fullest bucket on, each gets the first displacement that
    sends all its keys to free slots.
    """

    def __init__(self, keys: np.ndarray):
        n = self.size = len(keys)
        self.shifts = np.zeros(max(1, n // 3), np.uint64)
        bucket = (keys % np.uint64(len(self.shifts))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=len(self.shifts))
        begins = np.cumsum(counts) - counts
        taken = np.zeros(n, bool)
        tries = np.arange(1, 257, dtype=np.uint64)[:, None]
        for b in np.argsort(-counts, kind="stable"):
            if not counts[b]:
                break
            own = keys[order[begins[b] : begins[b] + counts[b]]]
            base = np.uint64(0)
            while True:
                slots = np.sort(self._slots(own[None, :], tries + base), axis=1)
                free = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if free.any():
                    k = int(np.argmax(free))
                    self.shifts[b] = tries[k, 0] + base
                    taken[slots[k]] = True
                    break
                base += np.uint64(256)

    def _slots(self, keys: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        moved = mix(keys + shifts * np.uint64(0x9E3779B97F4A7C15))
        return (moved % np.uint64(self.size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._slots(keys, self.shifts[(keys % np.uint64(len(self.shifts))).astype(np.int64)])


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: join the neighbours of lowest rank, leftmost first, until none join.

    Heap entries are single numbers: rank, then begin and end of the joined bytes.
    """
    n, rank_of, push, pop = len(piece), ranks.get, heapq.heappush, heapq.heappop
    bits = n.bit_length()
    double, mask = 2 * bits, (1 << bits) - 1
    after, before = list(range(1, n + 1)), list(range(-1, n))
    heap = []
    for i in range(n - 1):
        if (rank := rank_of(piece[i : i + 2])) is not None:
            heap.append(rank << double | i << bits | i + 2)
    heapq.heapify(heap)
    while heap:
        entry = pop(heap)
        i, end = entry >> bits & mask, entry & mask
        j = after[i]
        if j < 0 or j >= n or after[j] != end:
            continue  # one of the two has been merged since
        after[i], after[j] = end, -1
        if end < n:
            before[end] = i
            last = after[end]
            if (rank := rank_of(piece[i:last])) is not None:
                push(heap, rank << double | i << bits | last)
        h = before[i]
        if h >= 0 and (rank := rank_of(piece[h:end])) is not None:
            push(heap, rank << double | h << bits | end)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Memory:
    """Remembers up to twice `size` results; those not used for a while are forgotten."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def find(self, keys: list[bytes], make: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """The result of each distinct key; `make` computes those that are not remembered."""
        if len(self.new) > self.size:
            self.new, self.old = {}, self.new
        new, old = self.new, self.old
        missing = [k for k in keys if k not in new]
        found = {k: old[k] for k in missing if k in old}
        if len(found) < len(missing):
            missing = [k for k in missing if k not in found]
            new.update(zip(missing, make(missing)))
        new.update(found)
        return [new[k] for k in keys]


def gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges `values[begin : begin + size]`, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(begins - ends + sizes, sizes) + np.arange(total)]


def _chunk_bounds(part: Texts) -> np.ndarray:
    """Where texts can be cut without changing their pre-tokens, text starts included.

    That is before a white-space byte that follows an ASCII mark or letter or a two-byte letter.
    Other places, such as after a no-break space, stay inside a chunk.
    """
    data = part.data
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    plain = (data > 0x20) & (data < 0x7F)
    two_byte = np.zeros(len(data), bool)
    two_byte[1:] = (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & (plain | two_byte)[:-1]
    cut[part.offsets] = True
    return np.flatnonzero(cut)


def _same_bytes(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> bool:
    """Whether the ranges at `begins`, one after another, spell `data`."""
    step = 1 << 16
    for k in range(0, len(sizes), step):
        own = slice(k, k + step)
        start = int(sizes[:k].sum())
        piece = gather(data, begins[own], sizes[own])
        if not np.array_equal(piece, data[start : start + len(piece)]):
            return False
    return True


class Encoder:
    """Encodes texts with the ranks of a vocabulary."""

    def __init__(self, vocabulary: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = vocabulary
        self.pattern = regex.compile(pattern)
        entries = list(vocabulary)
        self.slot_of = PerfectHash(keys := _hash_all(entries))
        slots = self.slot_of(keys)
        self.slot_token, self.slot_id = [b""] * len(entries), np.empty(len(keys), "<u4")
        self.slot_id[slots] = list(vocabulary.values())
        for slot, entry in zip(slots.tolist(), entries):
            self.slot_token[slot] = entry
        self.chunks, self.merged = Memory(REMEMBERED), Memory(REMEMBERED)

    def _merge(self, tokens: list[bytes]) -> list[bytes]:
        merged = (merge_bytes(t, self.ranks) for t in tokens)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in merged]

    def _split(self, chunks: list[bytes]) -> list[bytes]:
        """Packed ids of chunks of text."""
        find = self.pattern.findall
        split = [find(c.decode()) for c in chunks]
        tokens = list(set(chain.from_iterable(split)))
        if not tokens:
            return [b""] * len(chunks)
        encoded = [t.encode() for t in tokens]
        slots = self.slot_of(_hash_all(encoded))
        packed = [i.tobytes() for i in self.slot_id[slots]]
        misses = [k for k, slot in enumerate(slots.tolist()) if self.slot_token[slot] != encoded[k]]
        for k, ids in zip(misses, self.merged.find([encoded[k] for k in misses], self._merge)):
            packed[k] = ids
        ids_of = dict(zip(tokens, packed)).__getitem__
        return [b"".join(map(ids_of, parts)) for parts in split]

    def encode(self, part: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids before each text."""
        bounds = _chunk_bounds(part)
        begins, ends = bounds[:-1], bounds[1:]
        if not len(begins):
            return np.zeros(0, "<u4"), np.zeros(len(part) + 1, np.int64)
        hashes = range_hashes(prefix_hashes(BYTE_VALUES[part.data]), begins, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        sizes, data = ends - begins, part.data.tobytes()
        if not _same_bytes(part.data, begins[first][which], sizes):  # two chunks share a hash
            first = which = np.arange(len(begins))
        chunks = [data[a:b] for a, b in zip(begins[first].tolist(), ends[first].tolist())]
        ids = self.chunks.find(chunks, self._split)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        stream = gather(flat, (np.cumsum(sizes) - sizes)[which], sizes[which])
        before = np.append(0, np.cumsum(sizes[which]))
        return stream, before[np.searchsorted(begins, part.offsets)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Vocabulary of a rank file: lines of a base64 token and its rank."""
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, data.splitlines()) if t}


@cache
def _encoder(rank_data: bytes, pattern: str) -> Encoder:
    return Encoder(read_ranks(rank_data), pattern)


@cache
def _token_bytes(rank_data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and begin and size by id; unused ids are empty."""
    ranks = read_ranks(rank_data)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())


def encode_texts(
    docs: DataFrame,
    rank_data: bytes,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    keep: list[str] | None = None,
    into: str = "encoded",
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into`: ids and n_tokens.

    `ids` are packed as little-endian unsigned 32-bit integers. Strings that look like special
    tokens are ordinary text. NULL and empty texts have no ids. `rank_data` is the content of a rank
    file (under a megabyte for 50,000 tokens), which travels with the tasks.
    """

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        encoder, ids, counts = _encoder(rank_data, pattern), [], []
        for part in slices(texts):
            stream, before = encoder.encode(part)
            ids.append(binary_array(stream, before * 4))
            counts.append(np.diff(before))
        return {"ids": pa.concat_arrays(ids), "n_tokens": np.concatenate(counts)}

    return map_rows(
        docs, [text_col], ENCODED, encode, keep=docs.columns if keep is None else keep, into=into
    )


def decode_ids(
    encoded: DataFrame, rank_data: bytes, ids_col: str, keep: list[str], into: str = "decoded"
) -> DataFrame:
    """The `keep` columns and a struct `into` with the bytes that the packed ids stand for.

    Any list of ids decodes, also one that splits a character, so the result is binary. NULL
    decodes to no bytes.
    """

    def decode(packed: pa.Array) -> dict[str, pa.Array]:
        data, begins, sizes = _token_bytes(rank_data)
        found = []
        for part in slices(packed):
            ids = part.data.view("<u4")
            before = np.append(0, np.cumsum(sizes[ids]))
            found.append(binary_array(gather(data, begins[ids], sizes[ids]), before[part.offsets // 4]))
        return {"text": pa.concat_arrays(found)}

    return map_rows(encoded, [ids_col], DECODED, decode, keep=keep, into=into)


def rank_file_data(folder: str | None = None) -> bytes:
    """Content of the multilingual rank file in `folder`, or in the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    ranks = rank_file_data()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks, keep=["doc_id"]).select("doc_id", "encoded.*")
    decoded = decode_ids(encoded, ranks, "ids", keep=["doc_id", "ids", "n_tokens"])
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded.text", 256).alias("decoded_sha256"),
    )
