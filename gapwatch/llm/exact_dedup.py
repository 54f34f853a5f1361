"""Keep one document of each distinct text, across all deliveries, by an index of digests.

The index is a Parquet table of SHA-256 digests with the id that each belongs
to, bucketed and sorted by digest.  A delivery is reduced to one row for each
distinct text, freed of those that the index holds by a sort-merge anti-join that
moves no row of the index, and appended.  So a run costs what is new, however
long the history is.  Everything is DataFrame expressions and SQL.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.texts import stored


def index_buckets(spark: SparkSession, index: str, buckets: int | None = None) -> int:
    """How many buckets an index has; a new one gets ``buckets``, by default the session's shuffle partitions."""
    layout = os.path.join(index, "layout")
    try:
        return spark.read.schema("buckets int").parquet(layout).first().buckets
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(layout)
    return buckets


def index_table(spark: SparkSession, index: str, id_type: str, buckets: int) -> str:
    """Name the index folder in the session's catalog, which is what lets Spark read it bucket by bucket."""
    name = "digest_index_" + hashlib.sha256(index.encode()).hexdigest()[:16]
    place = os.path.join(index, "digests").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return name


def text_digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, digest) of every row; a null text is an empty one."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return documents.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def add_to_index(digests: DataFrame, index: str, buckets: int | None = None) -> DataFrame:
    """Append the unseen digests of a delivery; return its distinct digests with the ids that they belong to.

    Returns digest, last_id (the largest id of the delivery with that text),
    group_size (rows of the delivery) and keep_id (what the index says).  Of
    texts that are new, the largest id stays; a text that an earlier delivery
    brought stays with its id, so a delivery that is run again changes nothing.
    """
    spark = digests.sparkSession
    buckets = index_buckets(spark, index, buckets)
    known = index_table(spark, index, digests.schema["id"].dataType.simpleString(), buckets)
    # Equal texts are combined before they are shuffled, however many there are of one.
    groups = digests.groupBy("digest").agg(F.max("id").alias("last_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(spark, groups, "exact_dedup").repartition(buckets, "digest")
    unseen = groups.join(spark.table(known).hint("merge"), "digest", "left_anti")
    unseen.select("digest", F.col("last_id").alias("keep_id")).write.insertInto(known)
    return groups.join(spark.table(known).hint("merge"), "digest")


def duplicate_report(
    documents: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None
) -> DataFrame:
    """Which document each one's text stays with, after adding these documents to the index.

    Returns one row for each input row: id, keep_id, group_size (rows of this
    table with the same text), kept and text_sha256.  Null texts are empty
    ones and duplicates of each other; rows that repeat an id and its text share
    its verdict; a null id stays only where no other row has the text.  An empty
    table gives no rows.
    """
    spark = documents.sparkSession
    digests = stored(spark, text_digests(documents, id_column, text_column), "exact_dedup")
    groups = add_to_index(digests, index, buckets)
    # Most texts occur once and keep their own id.  The others are written down, and the
    # join can then be split where one text has very many copies.
    shared = groups.filter((F.col("group_size") > 1) | ~F.col("keep_id").eqNullSafe(F.col("last_id")))
    shared = stored(spark, shared.select("digest", "keep_id", "group_size"), "exact_dedup").withColumn("shared", F.lit(True))
    keep_id = F.when(F.col("shared"), F.col("keep_id")).otherwise(F.col("id"))
    return digests.join(shared.hint("merge"), "digest", "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicated(
    documents: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None
) -> DataFrame:
    """The documents whose text no other document of this or an earlier delivery keeps: same columns, fewer rows."""
    kept = duplicate_report(documents, index, id_column, text_column, buckets).filter("kept")
    kept = kept.select(F.col(id_column).alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).distinct()
    same_text = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256) == F.col("_kept_text")
    return documents.join(kept, F.col(id_column).eqNullSafe(F.col("_kept_id")) & same_text, "left_semi")
