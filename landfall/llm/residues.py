"""Exact integer matrix products in float32: one product modulo each of several small primes.

Residues are small enough that float32 sums of their products have no rounding. Scores are put
together again from their remainders by mixed radix digits (Chinese remaindering), sign included.
"""

from __future__ import annotations

import numpy as np

#: Sums over this many products of residues below 126 stay under 2**24, where float32 is exact.
MAX_TERMS = 1024


def small_primes() -> list[int]:
    """The primes from 251 down to 101."""
    return [p for p in range(251, 100, -2) if all(p % d for d in range(3, 16, 2))]


def primes_for(largest: int) -> list[int]:
    """As many primes as it takes to tell all numbers from -largest to largest apart."""
    chosen, reach = [], 1
    for p in small_primes():
        if reach > 2 * largest:
            break
        chosen.append(p)
        reach *= p
    return chosen


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """`x` modulo p, between -p/2 and p/2, in place; twice, as the first quotient may be off by one."""
    for _ in range(2):
        x -= np.float32(p) * np.rint(x * np.float32(1 / p))
    return x


class Residues:
    """Rows of whole numbers, as float32 residues modulo each prime."""

    def __init__(self, rows: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [((rows + p // 2) % p - p // 2).astype(np.float32) for p in primes]

    def take(self, rows) -> Residues:
        some = object.__new__(Residues)
        some.primes, some.parts = self.primes, [part[rows] for part in self.parts]
        return some

    def products(self, other: Residues) -> np.ndarray:
        """Inner products of all rows with all rows of `other`, exact."""
        width = self.parts[0].shape[1]
        digits: list[np.ndarray] = []
        total, weight = 0, 1
        for p, a, b in zip(self.primes, self.parts, other.parts):
            rest = np.zeros((len(a), len(b)), np.float32)
            for k in range(0, width, MAX_TERMS):
                rest += _centred(a[:, k : k + MAX_TERMS] @ b[:, k : k + MAX_TERMS].T, p)
            rest = _centred(rest, p)
            for q, digit in zip(self.primes, digits):  # what is left after the earlier digits
                rest = _centred((rest - digit) * np.float32(pow(q, -1, p)), p)
            digits.append(rest)
            total = total + rest.astype(np.int64) * weight
            weight *= p
        return total
