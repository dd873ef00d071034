"""Suffix arrays and an FM-index over sequences of numbers, with whole-array operations."""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places in the order of their suffixes, and each place's rank by 1, 2, 4, ... symbols.

    Prefix doubling: a suffix is ranked by twice as many symbols in each step, and only suffixes that
    are still tied are sorted again. Ranks have one more entry, for the empty suffix, which is first.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    begins = np.append(True, symbols[order][1:] != symbols[order][:-1])[:n]
    first = np.flatnonzero(begins)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.repeat(first, np.diff(np.append(first, n)))
    ranks, step = [rank.copy()], 1
    while True:
        slot = np.flatnonzero(~(begins & np.append(begins[1:], True)[:n]))
        if not len(slot):
            return order, ranks
        place = order[slot]
        key = rank[place] * (n + 1) + rank[np.minimum(place + step, n)] + 1
        by = np.argsort(key, kind="stable")
        place, key = place[by], key[by]
        order[slot] = place
        new = np.append(True, key[1:] != key[:-1])
        begins[slot] = new
        rank[place] = np.repeat(slot[new], np.diff(np.append(np.flatnonzero(new), len(slot))))
        ranks.append(rank.copy())
        step *= 2


class WaveletTree:
    """Counts of a symbol before a place, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each of `symbols` occurs before the place beside it."""
        begin = np.zeros_like(places)
        for bit, ones, zeros in self.levels:
            up = ((symbols >> bit) & 1).astype(bool)
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
            places = np.where(up, zeros + ones[places], places - ones[places])
        return places - begin


class FMIndex:
    """Finds patterns in a sequence of numbers from 0 on by backward search."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        symbols = symbols.astype(np.int64) + 1  # 0 ends the sequence
        suffixes = np.append(len(symbols), sort_suffixes(symbols)[0])
        self.last = np.append(0, symbols)[suffixes]  # the symbol before each suffix
        self.tree = WaveletTree(self.last)
        self.smaller = np.append(0, np.cumsum(np.bincount(self.last)))
        sampled = (suffixes % sample == 0) | (suffixes == len(symbols))
        self.sampled, self.places = np.append(0, np.cumsum(sampled)), suffixes[sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row of `patterns`, the range of suffixes that begin with it."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        for column in patterns.T[::-1]:
            symbol = column.astype(np.int64) + 1
            known = symbol < len(self.smaller) - 1
            symbol = np.where(known, symbol, 0)
            low = self.smaller[symbol] + self.tree.rank(symbol, low)
            high = np.where(known, self.smaller[symbol] + self.tree.rank(symbol, high), low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes with these ranks begin: step back to a sampled one."""
        found, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        rows = rows.copy()
        while len(left):
            here = rows[left]
            done = self.sampled[here + 1] > self.sampled[here]
            found[left[done]] = self.places[self.sampled[here[done]]] + steps[left[done]]
            left, here = left[~done], here[~done]
            symbol = self.last[here]
            rows[left] = self.smaller[symbol] + self.tree.rank(symbol, here)
            steps[left] += 1
        return found
