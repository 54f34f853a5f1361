"""The live latest failure of each registered table per day, upserted as checks stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch import schemas as S
from gapwatch.functions.cron import cron_match_sql, with_cron_match
from gapwatch.plans.sql_parts import LATEST_FAILURES_SQL
from gapwatch.functions.times import data_date_sql
from gapwatch.operators import checks as C
from gapwatch.sources.tables import read_registry
from gapwatch.streaming.sources import check_log_stream, read_if_exists, run_until_caught_up
from gapwatch.workspace import run_folder, shared_base


LATEST_TYPE = T.StructType(
    [
        T.StructField("neg_time", T.LongType()),
        T.StructField("status_null", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("schedule_null", T.BooleanType()),
        T.StructField("schedule", T.StringType()),
        T.StructField("note_null", T.BooleanType()),
        T.StructField("note", T.StringType()),
        T.StructField("check_date", T.TimestampNTZType()),
    ]
)
FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("tbl_name", T.StringType()),
        T.StructField("latest", LATEST_TYPE),
        T.StructField("status", T.StringType()),
        T.StructField("check_date", T.TimestampNTZType()),
        T.StructField("schedule", T.StringType()),
        T.StructField("schedule_result", T.StringType()),
        T.StructField("check_day", T.DateType()),
    ]
)


def _with_outputs(merged: DataFrame) -> DataFrame:
    statuses = ", ".join(f"'{s}'" for s in S.FINDING_STATUSES)
    rows = merged.selectExpr(
        "check_day",
        "tbl_name",
        "latest",
        "latest.status AS status",
        "latest.check_date AS check_date",
        "latest.schedule AS schedule",
    )
    result = f"CASE WHEN status IN ({statuses}) THEN CASE WHEN {{m}} THEN '{S.MATCH}' ELSE '{S.UNMATCH}' END END"
    return with_cron_match(rows, "schedule", data_date_sql("check_date"), "schedule_result", result)


def upsert_batch(spark: SparkSession, batch: DataFrame, registry: DataFrame, table: str) -> None:
    """Merge a micro-batch into the findings table, rewriting only the days it touches.

    The merge keeps the minimum ordering key per (day, table), which is the
    latest failure whatever the arrival order, and is unchanged by replaying
    a batch.  The merged rows are checkpointed to the shared checkpoint
    directory before the day partitions they were read from are replaced.
    """
    fresh = C.table_days(C.all_days(batch), registry).filter("latest IS NOT NULL")
    fresh = fresh.select("check_day", "tbl_name", "latest")
    existing = read_if_exists(spark, table, FINDINGS_SCHEMA)
    if existing is not None:
        days = fresh.select("check_day").distinct()
        old = existing.join(days, "check_day", "left_semi").select("check_day", "tbl_name", "latest")
        fresh = fresh.unionByName(old)
    merged = fresh.groupBy("check_day", "tbl_name").agg(F.min("latest").alias("latest")).checkpoint()
    (
        _with_outputs(merged)
        .repartition("check_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("check_day")
        .parquet(table)
    )


def stream_latest_failure(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Keep the latest failure per registered table and day current while checks stream in, late ones included."""
    shared_base(spark)  # the merge checkpoints through the session's checkpoint directory
    base = base or run_folder(spark, "stream_latest_failure")
    table = os.path.join(base, "findings")
    registry = read_registry(spark, folder)
    builder = check_log_stream(spark, folder).writeStream.foreachBatch(
        lambda df, _: upsert_batch(spark, df, registry, table)
    )
    run_until_caught_up(builder, os.path.join(base, "_checkpoint"))
    found = read_if_exists(spark, table, FINDINGS_SCHEMA)
    if found is None:
        return spark.createDataFrame(
            [],
            "check_day date, tbl_name string, status string, check_date timestamp_ntz, schedule string, "
            "schedule_result string",
        )
    return found.select("check_day", "tbl_name", "status", "check_date", "schedule", "schedule_result")


# --- reference SQL (DuckDB), an independent statement of the same result ---

STREAM_LATEST_FAILURE_SQL = f"""
SELECT check_day, tbl_name, status, check_date, schedule,
  CASE WHEN status IN ('NO_DATA', 'ERROR_DATA') THEN
    CASE WHEN {cron_match_sql('schedule', 'check_date - INTERVAL 1 DAY')} THEN 'MATCH' ELSE 'UNMATCH' END
  END AS schedule_result
FROM ({LATEST_FAILURES_SQL}) l
"""
