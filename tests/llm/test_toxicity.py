"""The folded toxicity machine against a plain string kernel, on words made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.toxicity import DECAY, LEARNT_BYTES, Model, _vectors, _word_margins, _worst_words
from landfall.llm.words import slices

WORDS = ["dunderhead", "dunnderheed", "blockhead", "the", "straße", "ab", "x"]


def triples(word: str) -> Counter:
    """Letter triples in order that span at most six letters, edges included, less for each gap."""
    letters = b"\x01" + word.encode() + b"\x01"
    found = Counter()
    for a in range(len(letters)):
        for c in range(a + 2, min(len(letters), a + 6)):
            for b in range(a + 1, c):
                found[letters[a], letters[b], letters[c]] += DECAY ** (c - a - 2)
    return found


def kernel(one: str, other: str) -> float:
    """The kernel value; lengths are those of words in which no triple repeats."""
    a, b = triples(one), triples(other)
    length = lambda w: sum(max(0, len(w.encode()) + 2 - c) * (c - 1) * DECAY ** (2 * (c - 2)) for c in range(2, 6))
    return sum(v * b[t] for t, v in a.items()) / np.sqrt(length(one) * length(other))


def test_vectors_give_the_kernel():
    vectors = _vectors([w.encode() for w in WORDS])
    plain = [[kernel(a, b) for b in WORDS] for a in WORDS]
    # Triples that share a bucket may add a little.
    assert vectors @ vectors.T == pytest.approx(np.array(plain), abs=0.02)


def test_folded_weights_give_weighted_kernel_values():
    marks, weights = ["dunderhead", "the"], np.array([1.0, -0.5], np.float32)
    model = Model(weights @ _vectors([m.encode() for m in marks]), 0.25, 1.0, 0.0)
    (part,) = slices(pa.array([" ".join(WORDS)]))
    plain = [0.25 + sum(w * kernel(m, word) for w, m in zip(weights, marks)) for word in WORDS]
    assert _word_margins(part, model)[1] == pytest.approx(np.array(plain), abs=0.02)


def test_worst_words_are_different_and_ordered():
    model = Model(_vectors([b"dunderhead"])[0], 0.0, 1.0, 0.0)
    long_word = "dunderhead" * LEARNT_BYTES[1]
    (part,) = slices(pa.array([f"the Dunderhead, dunderhead dunnderheed x {long_word}", None, "b.l.o.c.k.h.e.a.d", "a"]))
    text, words, margins = _worst_words(part, model, 2)
    assert text.tolist() == [0, 0, 2] and words == [b"dunderhead", b"dunnderheed", b"blockhead"]
    assert margins[0] > margins[1] > margins[2] > 0
