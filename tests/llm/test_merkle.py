"""The manifest against trees built level by level in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gapwatch.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def climbed(found, at, node):
    """(siblings, top) from node ``at``, with ``node`` in its place."""
    others = []
    for level in found[:-1]:
        start = at - at % 2
        run = level[start : start + 2]
        others += [x for i, x in enumerate(run) if start + i != at]
        run[at - start] = node
        node, at = h(*run), at // 2
    return others, node


def plain(rows):
    """Brute force over (id, part, leaf, presented)."""
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: levels([r[2] for r in parts[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    out = []
    for place, name in enumerate(names):
        for at, (i, _, leaf, presented) in enumerate(parts[name]):
            inner, node = climbed(trees[name], at, presented)
            outer, root = climbed(top, place, node)
            out.append((i, leaf, trees[name][-1][0], top[-1][0], h(*inner, *outer), root, root == top[-1][0]))
    return sorted(out, key=str)


def made(spark, rows, **settings):
    leaves = spark.createDataFrame(rows, "id long, part string, leaf string, presented string")
    return merkle.manifest(leaves.repartition(5), **settings)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {"a": 5, "b": 1}, {None: 7, "": 3, "é": 9, "z": 4}, {"a": 1, "b": 1, "c": 1}, {"a": 0}])
@pytest.mark.parametrize("depth", [1, 2, 10])
def test_equals_the_plain_tree(spark, sizes, depth):
    """Small superblocks put several levels of them into small trees."""
    draw = random.Random(3)
    ids = draw.sample(range(2**60, 2**60 + 1000), sum(sizes.values()))  # beyond what a double can hold
    rows = []
    for part, size in sizes.items():
        for _ in range(size):
            i = ids.pop()
            rows.append((i, part, h(str(i)), h(str(i), "changed") if i % 3 == 0 else h(str(i))))
    assert sorted(map(tuple, made(spark, rows, depth=depth).collect()), key=str) == plain(rows)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a", h("x"), h("x")), (None, "a", h("y"), h("y")), (3, "a", h("z"), h("z")), (3, "a", h("z"), h("z"))]
    assert sorted(map(tuple, made(spark, rows).collect()), key=str) == plain(rows)


def test_paths_lead_to_the_root(spark):
    leaves = spark.range(40).select("id", F.lit("a").alias("part"), merkle.leaf_digest([F.col("id")]).alias("leaf"))
    for row in merkle.manifest(leaves.withColumn("presented", F.col("leaf")), with_paths=True).collect():
        assert merkle.folded(row.leaf, row.path.split()) == row.root


def test_leaf_writes_lengths_in_bytes(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(merkle.leaf_digest([F.col("a"), F.col("b"), F.col("c")]))
    assert row.first()[0] == h("2:12-2:é")
