"""Words of many texts at once: byte ranges and 64-bit hashes, computed on whole Arrow buffers.

A task gets its rows as Arrow batches. `slices` cuts a batch into runs of rows of about half a megabyte,
and `find_words` lists the words of one run without a Python loop over texts or words. Memory is
about 60 bytes per byte of the run; a single text longer than a run is a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_103_515_245, 1_812_433_253)


def _byte_map(is_word, lower: bool) -> np.ndarray:
    """Table from byte to itself (lower-cased on request) if it belongs to a word, else to 0."""
    table = np.array([b if is_word(b) else 0 for b in range(256)], dtype=np.uint8)
    if lower:
        table[65:91] = table[97:123]
    return table


def _is_space(b: int) -> bool:
    return b == 0x20 or 0x09 <= b <= 0x0D


def _is_alphanumeric(b: int) -> bool:
    return 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80


#: Runs of bytes without white space; NUL bytes count as word bytes, see `find_words`.
SPACED = _byte_map(lambda b: not _is_space(b), lower=False)
SPACED_LOWER = _byte_map(lambda b: not _is_space(b), lower=True)
#: Runs of ASCII digits and letters (lower-cased) and of all bytes above ASCII.
ALPHANUMERIC_LOWER = _byte_map(_is_alphanumeric, lower=True)
#: Lines.
LINES = _byte_map(lambda b: b != 0x0A, lower=False)


class Texts(NamedTuple):
    """Consecutive texts: their bytes, and where each begins; row `first_row` is the first."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in order: byte ranges, hashes, and per text the number of words before it."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Runs of rows of about `size` bytes; NULL counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if texts.null_count:
        texts = texts.fill_null(pa.scalar(b"").cast(texts.type))
    n = len(texts)
    if n == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if large else np.int32)
    offsets = offsets[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _fold(x: np.ndarray) -> np.ndarray:
    """A number below 2**33 that equals `x` modulo the prime."""
    return (x & _PRIME) + (x >> np.uint64(31))


@cache
def _powers() -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Powers of the hash bases and of their inverses, modulo the prime, from 0 to `SLICE_BYTES` - 1."""
    tables = []
    for base in (*_BASES, *(pow(b, -1, int(_PRIME)) for b in _BASES)):
        powers = np.ones(1, np.uint64)
        while len(powers) < SLICE_BYTES:  # x^0 .. x^(k-1), then the same times x^k
            step = np.uint64(pow(base, len(powers), int(_PRIME)))
            powers = np.concatenate([powers, powers * step % _PRIME])
        tables.append(powers.astype(np.uint32))
    return tables[:2], tables[2:]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """`p` such that `range_hashes(p, i, j)` identifies `values[i:j]`, which are evenly spread."""
    up, _ = _powers()
    sums = np.zeros((2, len(values) + 1), np.uint64)
    for half, (row, powers, base) in enumerate(zip(sums, up, _BASES)):
        for k in range(0, len(values), SLICE_BYTES):  # a long text takes no longer tables
            part = values[k : k + SLICE_BYTES]
            part = part >> np.uint64(33) if half else part & _PRIME
            part *= powers[: len(part)]
            if k:
                part = _fold(_fold(part)) * np.uint64(pow(base, k, int(_PRIME)))
            own = row[k + 1 : k + 1 + len(part)]
            np.cumsum(_fold(part), out=own)
            own += row[k]
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges of the values behind `sums`, mixed.

    Two polynomials modulo a prime below 2**31, each with its own base and its own half of the
    values. (Modulo 2**64, a single one would have texts that collide for every base.)
    """
    _, down = _powers()
    both = np.zeros(len(starts), np.uint64)
    for row, powers, base in zip(sums, down, _BASES):
        part = _fold(_fold(row[ends] - row[starts])) * powers[starts % SLICE_BYTES]
        if len(row) > SLICE_BYTES:
            further = range(0, len(row), SLICE_BYTES)
            scale = np.array([pow(base, -k, int(_PRIME)) for k in further], np.uint64)
            part = _fold(_fold(part)) * scale[starts // SLICE_BYTES]
        part = _fold(_fold(part))
        part -= _PRIME * (part >= _PRIME)
        both = (both << np.uint64(32)) | part
    return mix(both + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def find_words(texts: Texts, table: np.ndarray) -> Words:
    """Maximal runs of word bytes within each text; `table` maps other bytes to 0."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    mapped = table[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = mapped != 0
    if table is not ALPHANUMERIC_LOWER:  # a NUL byte is neither white space nor a line end
        inside[1:-1] |= data == 0
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    starts[offsets] |= inside[offsets + 1]
    ends[offsets] |= inside[offsets]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = prefix_hashes(BYTE_VALUES[mapped])
    return Words(starts, ends, range_hashes(sums, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(words: Words, length: int) -> np.ndarray:
    """Hash of the `length` words from each word on; windows may run into the next text."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return range_hashes(prefix_hashes(words.hashes), at, at + length)


def cut_words(part: Texts, words: Words, removed: np.ndarray) -> pa.StringArray:
    """The texts without the flagged words; each goes with what separates it from the next word."""
    gone = np.flatnonzero(removed)
    keep = np.ones(len(part.data), bool)
    if len(gone):
        text = np.searchsorted(words.first, gone, "right") - 1
        next_start = np.append(words.starts, len(part.data))[gone + 1]
        until = np.where(words.first[1:][text] == gone + 1, part.offsets[1:][text], next_start)
        edge = np.zeros(len(part.data) + 1, np.int64)
        np.add.at(edge, words.starts[gone], 1)
        np.add.at(edge, until, -1)
        keep = np.cumsum(edge)[:-1] == 0
    offsets = np.append(0, np.cumsum(keep))[part.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(part.data[keep]))
