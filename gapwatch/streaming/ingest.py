"""Continuous ingest of the check log: one row per check_id, partitioned by check day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch import schemas as S

from gapwatch.streaming.sources import check_log_stream, read_if_exists, run_until_caught_up
from gapwatch.workspace import run_folder

TABLE_COLUMNS = ["check_id", "tbl_name", "status", "check_date", "note", "data_non_exists_time", "loaded_at", "check_day"]
TABLE_SCHEMA = T.StructType(S.CHECK_LOG_SCHEMA.fields + [T.StructField("check_day", T.DateType())])


def ingest_batch(spark: SparkSession, batch: DataFrame, table: str, quarantine: str) -> None:
    """Append the batch's new checks to ``table``; rows without a time also go to ``quarantine``.

    A re-delivered check has the same check_id and check_date as its first
    copy, so it can only collide within its own day partition: the anti-join
    reads just the partitions of the days in the batch.  Replaying a batch
    finds its rows already present and appends nothing.  The quarantine is
    written first and takes each check once, so a run that stops in between
    leaves no row out and doubles none.
    """
    rows = batch.dropDuplicates(["check_id"]).withColumn("check_day", F.to_date("check_date")).select(*TABLE_COLUMNS)
    existing = read_if_exists(spark, table, TABLE_SCHEMA)
    if existing is not None:
        days = rows.select("check_day").distinct()
        dated = existing.join(days, "check_day", "left_semi")
        undated = existing.filter(F.col("check_day").isNull())
        seen = dated.select("check_id").unionByName(undated.select("check_id"))
        rows = rows.join(seen, "check_id", "left_anti")
    rows = rows.persist()
    try:
        undated = rows.filter(F.col("check_date").isNull()).drop("check_day")
        held = read_if_exists(spark, quarantine, S.CHECK_LOG_SCHEMA)
        if held is not None:
            undated = undated.join(held.select("check_id"), "check_id", "left_anti").select(*S.CHECK_LOG_SCHEMA.names)
        undated.write.mode("append").parquet(quarantine)
        rows.write.mode("append").partitionBy("check_day").parquet(table)
    finally:
        rows.unpersist()


def start_ingest(spark: SparkSession, source: DataFrame, base: str):
    """Run the ingest stream into ``base``/checks (and ``base``/quarantine) until caught up."""
    table, quarantine = os.path.join(base, "checks"), os.path.join(base, "quarantine")
    builder = source.writeStream.foreachBatch(lambda df, _: ingest_batch(spark, df, table, quarantine))
    return run_until_caught_up(builder, os.path.join(base, "_checkpoint"))


def stream_ingest_check_log(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Ingest the check log as a stream and return the resulting table (one row per check_id)."""
    base = base or run_folder(spark, "stream_ingest_check_log")
    start_ingest(spark, check_log_stream(spark, folder), base)
    table = read_if_exists(spark, os.path.join(base, "checks"), TABLE_SCHEMA)
    if table is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return table.select(*TABLE_COLUMNS)


# --- reference SQL (DuckDB), an independent statement of the same result ---

STREAM_INGEST_CHECK_LOG_SQL = "SELECT DISTINCT *, CAST(check_date AS DATE) AS check_day FROM check_log"
