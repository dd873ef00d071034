"""Merkle manifests against trees that the test builds node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from landfall.llm.manifest import build_manifest, fold, siblings


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top node, and for each leaf its siblings level by level."""
    own, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for i, at in enumerate(own):
            run = runs[at // 16]
            proofs[i] += run[: at % 16] + run[at % 16 + 1 :]
        nodes, own = [digest(r) for r in runs], [at // 16 for at in own]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "": 1}, {None: 3, "é": 700, "a": 257, "z": 256}])
def test_manifest_equals_a_tree_built_node_by_node(spark, sizes):
    rows = [(i, s, f"Text {i % 50}" if i % 7 else None) for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "key long, source string, text string").repartition(5, "text")
    built = build_manifest(table.withColumn("node", F.lit(1)), ["key", "source", "text"], "source", "key", {"key": F.col("key"), "source": F.col("source")})
    trees = {s: [leaf(r) for r in rows if r[1] == s] for s in sizes}
    tops = {s: grow(t) for s, t in trees.items()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = grow([tops[s][0] for s in order])
    got = built.select("*", siblings(F.col("path")).alias("proof"), fold(F.col("leaf"), F.col("path")).alias("folded"))
    seen = 0
    for r in got.collect():
        top, proofs = tops[r.item.source]
        assert r.leaf == trees[r.item.source][r.item.key]
        assert (r.subroot, r.root, r.folded) == (top, root, root)
        assert r.proof == "".join(proofs[r.item.key] + upper[order.index(r.item.source)])
        seen += 1
    assert seen == len(rows)


def test_changed_leaf_leads_to_another_root(spark):
    table = spark.range(40).select("id", F.lit("s").alias("source"))
    built = build_manifest(table, ["id"], "source", "id", {"id": F.col("id")})
    wrong = fold(F.sha2(F.lit("other"), 256), F.col("path"))
    assert built.where(wrong == F.col("root")).count() == 0


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, None), (1, None), (None, None)], "id long, source string")
    keep = {"id": F.col("id")}
    assert build_manifest(table.limit(0), ["id"], "source", "id", keep).count() == 0
    built = build_manifest(table, ["id"], "source", "id", keep).collect()
    assert [r.leaf for r in sorted(built, key=lambda r: r.item.id or 0)] == [leaf([None]), leaf([1]), leaf([1])]
    assert len({r.root for r in built}) == 1
