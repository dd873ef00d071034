"""Hashes of ranges depend on what the ranges hold, not on where they are."""

from __future__ import annotations

import numpy as np

from landfall.llm.words import BYTE_VALUES, SLICE_BYTES, prefix_hashes, range_hashes


def test_equal_ranges_have_equal_hashes_far_apart():
    pick = np.random.default_rng(0)
    data = pick.integers(0, 256, 2 * SLICE_BYTES + 5000)
    size = 3000
    places = np.array([0, SLICE_BYTES - 100, SLICE_BYTES + 4000, 2 * SLICE_BYTES - 1])
    for at in places[1:]:
        data[at : at + size] = data[:size]
    hashes = range_hashes(prefix_hashes(BYTE_VALUES[data]), places, places + size)
    alone = range_hashes(prefix_hashes(BYTE_VALUES[data[:size]]), np.zeros(1, int), np.array([size]))
    assert len({*hashes.tolist(), *alone.tolist()}) == 1
    every = np.arange(len(data) - 8)
    assert len(np.unique(range_hashes(prefix_hashes(BYTE_VALUES[data]), every, every + 8))) > len(data) - 4 * size
