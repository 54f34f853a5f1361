"""The digest index against plain dictionaries, within a delivery and across several."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from gapwatch.llm import exact_dedup

SCHEMA = "doc_id long, text string, keep_id string, digest string, kept int"


def documents(spark, rows):
    """Rows (id, text) with further columns whose names clash with the operator's own."""
    return spark.createDataFrame([(i, text, "x", "y", 0) for i, text in rows], SCHEMA)


def plain_report(rows, owners):
    """Brute force: who keeps each text, given the owners from earlier deliveries (changed in place)."""
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    for text, ids in groups.items():
        owners.setdefault(text, max(ids))
    return sorted(
        (i, owners[text or ""], len(groups[text or ""]), i == owners[text or ""], hashlib.sha256((text or "").encode()).hexdigest())
        for i, text in rows
    )


def test_deliveries_equal_the_plain_version(spark, scratch):
    draw = random.Random(5)
    texts = ["", None, "a", "a ", "A", "é", "é", "x" * 300_000, *(f"text {i}" for i in range(60))]
    owners, first = {}, 0
    for _ in range(3):
        rows = [(first + i, draw.choice(texts)) for i in range(150)]
        draw.shuffle(rows)
        first += 150
        got = exact_dedup.duplicate_report(documents(spark, rows), os.path.join(scratch, "index"), buckets=4)
        assert sorted(map(tuple, got.collect())) == plain_report(rows, owners)


def test_a_delivery_run_again_changes_nothing(spark, scratch):
    rows, index = [(1, "a"), (2, "a"), (3, "b"), (4, None)], os.path.join(scratch, "index")
    first = sorted(exact_dedup.duplicate_report(documents(spark, rows), index).collect())
    assert sorted(exact_dedup.duplicate_report(documents(spark, rows), index).collect()) == first
    kept = exact_dedup.deduplicated(documents(spark, rows), index)
    assert kept.columns == ["doc_id", "text", "keep_id", "digest", "kept"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_index_is_not_shuffled_and_keeps_its_buckets(spark, scratch):
    index = os.path.join(scratch, "index")
    digests = exact_dedup.text_digests(documents(spark, [(i, f"t{i}") for i in range(50)]))
    exact_dedup.add_to_index(digests, index, buckets=6).collect()
    assert exact_dedup.index_buckets(spark, index, 3) == 6
    table = exact_dedup.index_table(spark, index, "bigint", 6)
    again = spark.range(5).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest")).repartition(6, "digest")
    plan = again.join(spark.table(table).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    index_side = plan[plan.index("SortMergeJoin") :].split("FileScan")[0].split("Exchange")
    assert "Bucketed: true" in plan and len(index_side) == 2  # one exchange, for the new digests


def test_empty_table_and_null_ids(spark, scratch):
    assert exact_dedup.duplicate_report(documents(spark, []), os.path.join(scratch, "a")).collect() == []
    got = exact_dedup.duplicate_report(documents(spark, [(None, "a"), (None, "b"), (7, "b")]), os.path.join(scratch, "b"))
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got.collect()} == {(None, None, 1, True), (None, 7, 2, False), (7, 7, 2, True)}
