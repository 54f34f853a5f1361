"""A Merkle manifest of a dataset: one root digest for all of it, and a proof for every document.

Documents are leaves, in order, of one hash tree for each part of the dataset
(such as a language); the parts' roots are the leaves of a last tree, whose root
stands for the whole.  Trees are cut into superblocks of 1,024 nodes, and each
superblock is worked on by itself:

* upwards, a superblock becomes one node of the next level, until a tree has one;
* downwards, the nodes of a superblock meet the siblings that lie above it.  One
  ``applyInPandas`` over the cogrouped superblock then reduces its nodes again, joins
  the inner and outer siblings to proofs, and folds each document's digest up
  to a root.

No task sees more than one superblock and the path above it, and the siblings of
a path are as many as the tree has levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.texts import stored

#: Levels of a tree in one superblock of 2 ** DEPTH nodes.
DEPTH = 10
NODE = "tree string, position long, nodes long, digest string"
PATH = "tree string, position long, path string, subroot string, root string"
Finish = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
PROVEN = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest_of(texts: Iterable[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and its value; ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


# --- inside a superblock ------------------------------------------------------


def levels_of(digests: list[str], nodes: int, depth: int) -> list[list[str]]:
    """A superblock's nodes level by level, its one top node last.

    ``nodes`` is how many nodes the whole tree has on the lowest level: a tree of
    several superblocks takes each of them up by all its levels, even one that
    holds a single node.
    """
    levels = [digests]
    while len(levels) <= depth if nodes > 1 << depth else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest_of(below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The path from node ``at`` to the top: the other node of each run with its side, or - for a run of one."""
    path = []
    for level in levels[:-1]:
        if at % 2:
            path.append("<" + level[at - 1])
        else:
            path.append(">" + level[at + 1] if at + 1 < len(level) else "-")
        at //= 2
    return path


def folded(node: str, path: Iterable[str]) -> str:
    """The digest at the end of a path that starts from ``node``."""
    for step in path:
        if step[0] == "<":
            node = digest_of((step[1:], node))
        elif step[0] == ">":
            node = digest_of((node, step[1:]))
        else:
            node = digest_of((node,))
    return node


# --- trees of any size --------------------------------------------------------


def positioned(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's position in its tree and the tree's number of nodes; ``order`` starts with the tree.

    Rows are sorted over all partitions at once, so a tree may span any
    number of them.  Where it continues follows from its rows in each partition.
    """
    spark = rows.sparkSession
    lined = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    lined = stored(
        spark, lined.select("*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row")), "merkle"
    )
    runs = lined.groupBy("tree", "run").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree",
        "run",
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("nodes"),
    )
    return lined.join(runs, ["tree", "run"]).withColumn("position", F.col("row") + F.col("shift")).drop("run", "row", "shift")


def in_superblocks(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.withColumn("superblock", F.shiftright("position", depth))


def climb(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """Levels of superblocks from the given nodes (NODE) up to one node for each tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        first = block.iloc[0]
        node = levels_of(block["digest"].tolist(), int(first["nodes"]), depth)[-1][0]
        return pd.DataFrame(
            {
                "tree": [first["tree"]],
                "position": [int(first["position"]) >> depth],
                "nodes": [-(-int(first["nodes"]) >> depth)],
                "digest": [node],
            }
        )

    found = [nodes]
    most = nodes.agg(F.max("nodes")).first()[0] or 1
    while most > 1:
        lower = in_superblocks(found[-1].select("tree", "position", "nodes", "digest"), depth)
        found.append(stored(nodes.sparkSession, lower.groupBy("tree", "superblock").applyInPandas(top, NODE), "merkle"))
        most = -(-most >> depth)
    return found


def met(nodes: DataFrame, outer: DataFrame, depth: int, finish: Finish, schema: str) -> DataFrame:
    """Cogroup the nodes of each superblock with the path that lies above it."""
    above = outer.withColumnRenamed("position", "superblock")
    nodes = in_superblocks(nodes, depth).groupBy("tree", "superblock")
    return nodes.cogroup(above.groupBy("tree", "superblock")).applyInPandas(finish, schema)


def paths(depth: int) -> Finish:
    """The whole path of every node of a superblock."""

    def finish(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("position"), outer.iloc[0]
        levels = levels_of(nodes["digest"].tolist(), int(nodes["nodes"].iloc[0]), depth)
        outside = above["path"].split()
        own = [" ".join(siblings(levels, at) + outside) for at in range(len(nodes))]
        return pd.DataFrame(
            {"tree": nodes["tree"], "position": nodes["position"], "path": own, "subroot": above["subroot"], "root": above["root"]}
        )

    return finish


def proofs(depth: int, with_paths: bool) -> Finish:
    """As ``paths``, for leaves: digest each proof and fold each presented digest to a root."""

    def finish(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("position"), outer.iloc[0]
        leaves = nodes["digest"].tolist()
        levels = levels_of(leaves, int(nodes["nodes"].iloc[0]), depth)
        outside = above["path"].split()
        outside_digests = "".join(step[1:] for step in outside)
        ends: dict[str, str] = {}  # most leaves of a superblock reach the same top node
        proven, roots, whole = [], [], []
        for at, presented in enumerate(nodes["presented"]):
            inside = siblings(levels, at)
            proven.append(digest_of([*(step[1:] for step in inside), outside_digests]))
            top = folded(presented, inside)
            if top not in ends:
                ends[top] = folded(top, outside)
            roots.append(ends[top])
            if with_paths:
                whole.append(" ".join(inside + outside))
        found = {
            "id": nodes["id"],
            "leaf": leaves,
            "subroot": above["subroot"],
            "root": above["root"],
            "proof_sha256": proven,
            "folded_root": roots,
        }
        return pd.DataFrame(found | ({"path": whole} if with_paths else {}))

    return finish


def manifest(leaves: DataFrame, with_paths: bool = False, depth: int = DEPTH) -> DataFrame:
    """Prove every leaf of a dataset.

    ``leaves`` has id, part (which tree), leaf (its digest) and presented: the
    digest that is checked against the tree, the leaf itself or one worked out
    again from data that may have changed.  Leaves go by id, nulls first, equal
    ids by digest; parts go by name, null first.

    Returns one row for each leaf: id, leaf, subroot (of its part), root,
    proof_sha256 (of its siblings from the bottom to the top), folded_root and
    verified; ``with_paths`` adds path, the siblings themselves, each with the
    side that it is on.  A superblock has 2 ** ``depth`` nodes.  An empty table gives
    no rows.
    """
    spark, id_type = leaves.sparkSession, leaves.schema["id"].dataType
    # No part's name is empty once it is marked, so null comes first and is a key like others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))
    placed = positioned(leaves.select("id", tree.alias("tree"), F.col("leaf").alias("digest"), "presented"), ["tree", "id", "digest"])
    placed = stored(spark, placed.withColumn("id", F.col("id").cast("string")), "merkle")
    levels = climb(placed, depth)

    # One row for each part: few enough for one task to number them.
    parts = levels[-1].select(F.col("tree").alias("part"), F.lit("").alias("tree"), F.col("digest"))
    by_name = Window.partitionBy("tree")
    parts = parts.select(
        "part", "tree", (F.row_number().over(by_name.orderBy("part")) - 1).cast("long").alias("position"),
        F.count(F.lit(1)).over(by_name).alias("nodes"), "digest",
    )
    parts = stored(spark, parts, "merkle")
    top = climb(parts, depth)
    root = top[-1].select("tree", "position", F.lit("").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for level in reversed(top[:-1]):
        root = met(level.select("tree", "position", "nodes", "digest"), root, depth, paths(depth), PATH)
    outer = parts.select("position", F.col("part").alias("tree"), "digest").join(root.drop("tree", "subroot"), "position")
    outer = outer.select("tree", F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    for level in reversed(levels[1:-1]):
        outer = met(level, outer, depth, paths(depth), PATH)
    found = met(placed, outer, depth, proofs(depth, with_paths), PROVEN + (", path string" if with_paths else ""))
    return found.withColumn("id", F.col("id").cast(id_type)).withColumn("verified", F.col("folded_root") == F.col("root"))
