"""Hard negatives against a plain search, and exact products against whole-number ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import hard_negatives
from landfall.llm.hard_negatives import mine_hard_negatives
from landfall.llm.residues import Residues, primes_for

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, packed string, rank int"


@pytest.mark.parametrize("width, largest", [(3, 5), (64, 300), (2500, 40_000)])
def test_products_are_exact(width, largest):
    pick = np.random.default_rng(width)
    a, b = pick.integers(-largest, largest + 1, (7, width)), pick.integers(-largest, largest + 1, (90, width))
    a[0], b[0], b[1] = largest, largest, -largest
    primes = primes_for(width * largest**2)
    assert (Residues(a, primes).products(Residues(b, primes)) == a @ b.T).all()


def expected(rows):
    """By the definition, one anchor at a time; ids are unique here."""
    rows = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in (i for i in rows if i % 4 == 0):
        score = {i: sum(x * y for x, y in zip(v, rows[a][0])) for i, (v, _) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][1] == rows[a][1]][:5]:
            fits = [i for i in order if rows[i][1] != rows[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:3], 1)}
    return found


def test_search_equals_a_plain_one(spark, monkeypatch):
    pick = random.Random(1)
    rows = [(i, [pick.gauss(0.2, 0.4) for _ in range(6)], i % 3) for i in range(300)]
    rows += [(i, rows[4][1], 1) for i in range(300, 330)]  # copies tie
    rows += [(330, rows[0][1][:2], 0), (331, [], 2), (332, None, 1), (334, [0.1, None], 0), (335, [math.nan], 1)]
    rows += [(336, [math.inf] * 6, 1), (340, rows[8][1], None), (344, rows[8][1], 77)]
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    table = spark.createDataFrame([(*r, None, None, 1) for r in rows], SCHEMA).repartition(3)
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1200)  # several blocks of anchors
    got = mine_hard_negatives(table, F.col("vec_id") % 4 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(rows)


def test_odd_tables(spark):
    table = spark.createDataFrame([(4, [1.0], 1), (4, [1.0], 1), (5, [1.0], 1), (6, [0.6], 2), (None, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    got = mine_hard_negatives(table, F.col("vec_id") == 4)
    assert [tuple(r) for r in got.collect()] == [(4, 5, 1, 6, 65536, 153 * 256)]
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(table.withColumn("embedding", F.array(F.lit(1e9))), F.lit(True))
