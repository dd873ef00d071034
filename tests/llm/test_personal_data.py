"""Personal data finds. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from landfall.llm.personal_data import KINDS, _disguise, _reconciled, find_personal_data, passes_luhn, plain_spans, train_tagger
from landfall.llm.tagger import PAD, Tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def card(pick: random.Random) -> str:
    digits = "".join(pick.choices("0123456789", k=15))
    return next(digits + d for d in "0123456789" if passes_luhn((digits + d).encode()))


def piece(pick: random.Random) -> str:
    number = lambda n: "".join(pick.choices("0123456789", k=n))
    return pick.choice([
        lambda: f"{pick.choice(['ann', 'li.wu', 'x'])}{number(2)}@mail{number(1)}.example.com",
        lambda: ".".join(str(pick.randrange(256)) for _ in range(4)),
        lambda: card(pick),
        lambda: f"+1 ({number(3)}) 555-{number(4)}",
    ])()


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, name in enumerate(KINDS):
        for m in re.finditer(PATTERNS[name], text):
            digits = re.sub("[^0-9]", "", m.group())
            if name == "ip" and max(map(int, m.group().split("."))) > 255:
                continue
            if name == "card" and not (12 <= len(digits) <= 19 and passes_luhn(digits.encode())):
                continue
            if name != "phone" or 9 <= len(digits) <= 15:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_plain_spans_equal_the_patterns():
    pick = random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choices(["1", "23", ".", "-", " ", "@", "+", "a", "b.c", "(", "_", "256", "4"], k=pick.randrange(40)))
        assert plain_spans(text.encode()) == by_pattern(text), text
    for _ in range(300):
        text = pick.choice(["", " ", "x", ", "]).join(piece(pick) for _ in range(4))
        assert plain_spans(text.encode()) == by_pattern(text), text


def test_gradient_is_the_slope_of_the_loss():
    pick, tagger = np.random.default_rng(0), Tagger(3, 4)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    windows, tags = pick.integers(0, 6, (8, 5)), np.zeros((8, 5), int)
    tags[2:4], windows[6:, :3] = 1, PAD
    _, gradient = tagger.loss(windows, tags)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), weight.shape)
        losses = []
        for change in (1e-3, -2e-3):
            weight[at] += change
            losses.append(tagger.loss(windows, tags)[0])
        weight[at] += 1e-3
        assert gradient[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=1e-4), name


def test_places_after_the_end_change_nothing():
    tagger, pick = Tagger(5, 8, seed=4), np.random.default_rng(1)
    short = np.full((21, 30), PAD)
    short[:20] = pick.integers(32, 127, (20, 30))
    long = np.vstack([short, np.full((15, 30), PAD)])
    assert (tagger.decode(long)[:21] == tagger.decode(short)).all()


def test_finds_are_reconciled():
    assert _reconciled([(5, 0, 20), (12, 0, 30), (28, 1, 31), (40, 3, 50)], [(45, 2, 48)]) == [(5, 0, 30)]


@pytest.fixture(scope="module")
def prose():
    pick = random.Random(8)
    words = ["the", "éa", "ta.", "mora", "at", "pan", "Vent,", "ilo", "2.0", "v1"]
    text = lambda n: " ".join(pick.choices(words, k=n))
    return [(text(pick.randrange(1, 60)), piece(pick), text(pick.randrange(1, 60))) for _ in range(700)]


def test_disguised_data_held_out_and_odd_texts(spark, prose):
    pick = random.Random(2)
    rows = [(i, f"{a} {p} {b}", "x") for i, (a, p, b) in enumerate(prose[:500])]
    docs = spark.createDataFrame([*rows, (None, "a@b.c", None), (900, None, None)], "doc_id long, text string, personal string")
    tagger, new = train_tagger(docs), {}
    for i, (a, p, b) in enumerate(prose[500:]):
        hidden = _disguise(plain_spans(p.encode())[0][1], p, pick)
        new[i] = f"{a} {hidden} {b}", len(a) + 1, len(a) + 1 + len(hidden)
    new[1000] = ("ta ilo " * 180_000 + prose[0][1], 0, 0)
    odd = [(2000, None), (2001, ""), (2002, "😀"), (None, "no one")]
    table = spark.createDataFrame([*((i, t[0]) for i, t in new.items()), *odd], "doc_id long, text string")
    got = {r.doc_id: r.found for r in find_personal_data(table, tagger, into="found").collect()}
    hits = sum(any(s.start < b and a < s.end for s in [*got[i].plain, *got[i].disguised]) for i, (_, a, b) in new.items() if i < 1000)
    assert hits >= 170
    assert [(s.start, s.end) for s in got[1000].plain][0] == (7 * 180_000, len(new[1000][0]))
    assert not got[1000].disguised and all(not got[i].plain and not got[i].disguised for i in (2000, 2001, 2002, None))
    plain = find_personal_data(docs, tagger, into="found").where("doc_id < 500").collect()
    assert all([(s.start, KINDS.index(s.kind), s.end) for s in r.found.plain] == by_pattern(r.text) for r in plain)
    # What else is found are placed numbers that their pattern lost, by a digit before them for one.
    placed = {i: (len(a) + 1, len(a) + 1 + len(p)) for i, (a, p, _) in enumerate(prose[:500])}
    assert all((s.start, s.end) == placed[r.doc_id] for r in plain for s in r.found.disguised)


def test_without_training_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    tagger = train_tagger(nothing)
    assert find_personal_data(nothing, tagger).count() == 0
    text = spark.createDataFrame([(1, "ann (at) host dot com")], "doc_id long, text string")
    assert find_personal_data(text, tagger).first().personal.disguised == []
