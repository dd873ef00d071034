"""Likelihood of words under a unigram model of subword pieces, over all ways to split them."""

from __future__ import annotations

import numpy as np

from landfall.llm.words import BYTE_VALUES, prefix_hashes, range_hashes


class Pieces:
    """A vocabulary of byte strings, with every prefix, to walk along a text one byte at a time."""

    def __init__(self, vocabulary: dict[bytes, int]):
        prefixes: dict[bytes, list] = {}
        for piece, number in vocabulary.items():
            for n in range(1, len(piece)):
                prefixes.setdefault(piece[:n], [-1, False])[1] = True
            prefixes.setdefault(piece, [-1, False])[0] = number
        texts = list(prefixes)
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        sums = prefix_hashes(BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)])
        keys = range_hashes(sums, bounds[:-1], bounds[1:])
        # Open addressing: a key is at its home slot or soon after.
        self.mask = (1 << (len(keys) * 4).bit_length()) - 1
        self.keys = np.zeros(self.mask + 1, np.uint64)
        self.number = np.full(self.mask + 1, -1, np.int32)
        self.longer = np.zeros(self.mask + 1, bool)
        number = np.array([v[0] for v in prefixes.values()], np.int32)
        longer = np.array([v[1] for v in prefixes.values()])
        home, left = (keys & np.uint64(self.mask)).astype(np.int64), np.arange(len(keys))
        while len(left):
            slots, first = np.unique(home[left], return_index=True)
            free = self.keys[slots] == 0
            slots, placed = slots[free], left[first[free]]
            self.keys[slots], self.number[slots], self.longer[slots] = keys[placed], number[placed], longer[placed]
            left = np.setdiff1d(left, placed)
            home[left] = (home[left] + 1) & self.mask
        self.size = max(vocabulary.values(), default=-1) + 1

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a slot without a number for unknown ones."""
        slot = (keys & np.uint64(self.mask)).astype(np.int64)
        left = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & self.mask
            here = self.keys[slot[left]]
            left = left[(here != keys[left]) & (here != 0)]
        return slot

    def edges(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (begin, end, piece) such that the piece stands there inside one of the ranges."""
        sums = prefix_hashes(BYTE_VALUES[data])
        begin, length, found = np.arange(len(data)), 0, []
        until = np.repeat(bounds[1:], np.diff(bounds))
        while len(begin):
            length += 1
            begin = begin[begin + length <= until[begin]]
            slot = self._find(range_hashes(sums, begin, begin + length))
            number = self.number[slot]
            piece = number >= 0
            found.append((begin[piece], begin[piece] + length, number[piece]))
            begin = begin[self.longer[slot]]
        return tuple(map(np.concatenate, zip(*found))) if found else (begin, begin, begin)


def _steps(key: np.ndarray) -> list[np.ndarray]:
    """Edges grouped by key, in rising order."""
    order = np.argsort(key, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(key[order])) + 1) if len(order) else []


def word_scores(
    pieces: Pieces, log_p: np.ndarray, data: np.ndarray, bounds: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each word: forward recursion in log space over all its segmentations.

    Word k is `data[bounds[k]:bounds[k+1]]`. With `counts`, also how often each piece is expected to
    be used if word k occurs `counts[k]` times.
    """
    begin, end, piece = pieces.edges(data, bounds)
    size = np.diff(bounds)
    word = np.repeat(np.arange(len(size)), size)
    # Word k has size + 1 nodes, from its own begin on; node numbers skip one for each earlier word.
    source, target = begin + word[begin], end + word[begin]
    place, weight = end - bounds[word[begin]], log_p[piece]
    forward = np.full(len(data) + len(size), -np.inf)
    starts = bounds[:-1] + np.arange(len(size))
    forward[starts] = 0.0
    longest = int((end - begin).max(initial=0)) + 1
    steps = _steps(place * longest + (end - begin))
    for edge in steps:  # of one length and one end place: every word has one at most
        t = target[edge]
        forward[t] = np.logaddexp(forward[t], forward[source[edge]] + weight[edge])
    total = forward[starts + size]
    if counts is None:
        return total, None
    backward = np.full(len(forward), -np.inf)
    backward[starts + size] = 0.0
    from_end = bounds[1:][word[begin]] - begin
    for edge in _steps(from_end * longest + (end - begin)):
        s = source[edge]
        backward[s] = np.logaddexp(backward[s], backward[target[edge]] + weight[edge])
    owner = word[begin]
    with np.errstate(invalid="ignore"):
        share = np.exp(forward[source] + weight + backward[target] - total[owner])
    used = np.bincount(piece, np.nan_to_num(share) * counts[owner], minlength=pieces.size)
    return total, used
