"""A Merkle tree over a table: one digest proves the whole, a short proof each row.

Rows are leaves in the order of a key, one tree per group, and a last tree joins the groups. Every 16
consecutive nodes have a parent. Aligned blocks of 256 nodes keep a level as one string of hex digests:
fixed-width substrings of it are hashed to the parents, and what flanks a node inside its run are its
siblings. The blocks' own nodes are the leaves of the next, 256 times smaller stage, up to one root.
All of it is SQL expressions. A block is the largest thing that a task handles as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.rows import stored
from landfall.sources.tables import read_table

RUN, BLOCK, DIGEST = 16, 256, 64

#: The flanks of node `i` in a level: the rest of its run, before it and after it.
_RUN_OF = f"substring({{level}}, (i div {RUN}) * {RUN * DIGEST} + 1, {RUN * DIGEST})"
_FLANKS = (
    f"named_struct('left', substring({_RUN_OF}, 1, i % {RUN} * {DIGEST}),"
    f" 'right', substring({_RUN_OF}, i % {RUN} * {DIGEST} + {DIGEST + 1}, {RUN * DIGEST}))"
)
_NO_PATH = "cast(array() as array<struct<left: string, right: string>>)"
#: Flanks at each of a block's levels: none for a lone node, one up to 16 nodes, two beyond.
_STEPS = f"""
    case when size = 1 then {_NO_PATH}
         when size <= {RUN} then array({_FLANKS.format(level="level")})
         else array({_FLANKS.format(level="level")},
                    transform(array(i div {RUN}), i -> {_FLANKS.format(level="parents")})[0]) end
"""


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and itself, or `-` for NULL."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that `node` leads to with the siblings of `path`."""
    return F.aggregate(path, node, lambda n, s: F.sha2(F.concat(s["left"], n, s["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path as one string, from the leaf's run up, each run left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's place within its tree, and the size of the tree.

    Nodes are dealt to ranges of the whole order, so a tree of any size is spread over many tasks.
    Within a range nodes are numbered from where the tree's earlier ranges end.
    """
    ranged = nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "ranged-nodes")
    per_part = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_part.select(
        "tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    numbered = ranged.withColumn("own", own).join(shifts, ["tree", "part"])
    return numbered.withColumn("place", F.col("own") + F.col("shift")).drop("own", "shift", "part")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of each stage, and (tree, node) with the top node of each tree.

    `nodes` has tree, place, size, node, and an item that goes with the node.
    """
    stages = []
    while True:
        blocks = (
            nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
            .agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "node", "item"))).alias("nodes"))
            .withColumn("level", F.array_join("nodes.node", ""))
            .withColumn(
                "parents",
                F.expr(
                    f"array_join(transform(sequence(0, (size(nodes) - 1) div {RUN}), i ->"
                    f" sha2(substring(level, i * {RUN * DIGEST} + 1, {RUN * DIGEST}), 256)), '')"
                ),
            )
        )
        top = F.expr(f"case when size = 1 then level when size <= {RUN} then parents else sha2(parents, 256) end")
        stages.append(stored(blocks.withColumn("top", top), "tree-blocks"))
        largest = stages[-1].agg(F.max("size")).first()[0] or 0
        if largest <= BLOCK:
            return stages, stages[-1].select("tree", F.col("top").alias("node"))
        nodes = stages[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.expr(f"(size - 1) div {BLOCK} + 1").alias("size"),
            F.col("top").alias("node"),
            F.lit(None).cast("string").alias("item"),
        )


def _with_paths(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, place, node, item, path) and the other columns of `above`, for each leaf.

    `above` has tree and the path from the top of each tree on. Going down, each block is joined with
    the path of its own node.
    """
    carried = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(stages):
        held = above.select("tree", F.col("place").alias("block"), "path", *carried)
        each = F.expr(f"transform(nodes, (n, i) -> struct(n.place, n.node, n.item, concat({_STEPS}, path) as path))")
        above = blocks.join(held, ["tree", "block"]).select("tree", *carried, F.inline(each))
    return above


def build_manifest(docs: DataFrame, columns: Sequence[str], group_by: str, order_by: str, keep: dict[str, Column]) -> DataFrame:
    """One row per row of `docs`: the `keep` columns in a struct `item`, leaf, subroot, root and path.

    A leaf is the digest of `columns` (see `leaf_digest`). Leaves with the same `group_by` form a tree
    in the order of `order_by`, rows that tie in the order of their digests; its top is the subroot.
    The subroots, in the order of their groups, form the last tree, whose top is the root. `path` holds
    the siblings from the leaf to the root; `fold` recomputes the root from it. NULL is a group and a
    key of its own and comes first. Repeated rows are leaves of their own. A table of one row has an
    empty path, an empty one gives an empty result.
    """
    # "s" before each name leaves the empty string to NULL and keeps the order.
    tree = F.coalesce(F.concat(F.lit("s"), docs[group_by].cast("string")), F.lit(""))
    item = F.struct(*(value.alias(name) for name, value in keep.items()))
    leaves = docs.select(
        tree.alias("tree"), docs[order_by].alias("key"), leaf_digest([docs[c] for c in columns]).alias("node"), item.alias("item")
    )
    leaves = _placed(stored(leaves, "leaves"), ["key", "node"]).drop("key")
    stages, subroots = _grown(leaves)
    joined = subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("item"))
    upper, root = _grown(_placed(joined, ["item"]))
    above = _with_paths(upper, root.select("tree", F.expr(_NO_PATH).alias("path"), F.col("node").alias("root")))
    above = above.select(F.col("item").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    return _with_paths(stages, above).select("item", F.col("node").alias("leaf"), "subroot", "root", "path")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its leaf, subroot, root and proof, and whether a tampered copy is found out.

    In every fifth document, by a hash of its id, capitals A to Z are made small after the manifest is
    built. Its leaf is then recomputed and folded with the original siblings.
    """
    docs = read_table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = leaf_digest([small if c == "text" else F.col(c) for c in fields])
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    keep = {"doc_id": F.col("doc_id"), "tampered": F.when(chosen, tampered)}
    built = build_manifest(docs, fields, "source", "doc_id", keep)
    folded = fold(F.coalesce("item.tampered", "leaf"), F.col("path"))
    return built.select(
        "item.doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
