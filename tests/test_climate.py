"""Climate jobs against plain-Python versions over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from landfall import jobs
from landfall.plans import climate
from tests.support import assert_same_rows


def _kmeans_by_hand(profiles, k=5):
    """Lloyd's algorithm exactly as specified, in plain Python."""
    keys = sorted(profiles, key=lambda key: (sum(profiles[key]) / 12, key))
    n = len(keys)
    centres = [list(profiles[keys[(j * n) // k]]) for j in range(k)]

    def dist(p, c):
        return math.sqrt(sum((a - b) ** 2 for a, b in zip(p, c)))

    def nearest(p):
        best, idx = dist(p, centres[0]), 0
        for j in range(1, k):
            d = dist(p, centres[j])
            if d < best:
                best, idx = d, j
        return idx

    assign = None
    while True:
        new = {key: nearest(profiles[key]) for key in keys}
        members = defaultdict(list)
        for key, j in new.items():
            members[j].append(profiles[key])
        for j, rows in members.items():
            centres[j] = [sum(col) / len(rows) for col in zip(*rows)]
        if new == assign:
            break
        assign = new
    return {key: (j, dist(profiles[key], centres[j])) for key, j in assign.items()}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_clusters_match_plain_lloyd(spark, data_root, size):
    root = f"{data_root}/{size}"
    temps = jobs.read_table(spark, root, "city_temperatures")
    normals = climate.monthly_normals(temps).collect()
    profiles = {tuple(r[c] for c in climate.SERIES): [r[f"m{m}"] for m in range(1, 13)]
                for r in normals}
    expected = _kmeans_by_hand(profiles)
    got = jobs.city_climate_clusters(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        j, d = expected[tuple(r[c] for c in climate.SERIES)]
        assert r["cluster"] == j
        assert math.isclose(r["distance"], d, rel_tol=1e-9, abs_tol=1e-9)


def test_monthly_normals_by_hand(spark, sf001):
    temps = jobs.read_table(spark, sf001, "city_temperatures").dropDuplicates().collect()
    sums = defaultdict(lambda: [[0.0, 0] for _ in range(12)])
    for r in temps:
        if r["AverageTemperature"] is not None:
            cell = sums[(r["City"], r["Country"], r["Latitude"], r["Longitude"])][int(r["dt"][5:7]) - 1]
            cell[0] += r["AverageTemperature"]
            cell[1] += 1
    expected = [(*key, *[s / n for s, n in cells]) for key, cells in sums.items()
                if all(n for _, n in cells)]
    got = climate.monthly_normals(jobs.read_table(spark, sf001, "city_temperatures")).collect()
    assert_same_rows(got, expected, "normals")
