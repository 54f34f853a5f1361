"""Daily verdicts on the stream when each table has its own lateness allowance."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.functions.times import day_start, micros_since_epoch
from gapwatch.plans.sql_parts import joined_sql, verdicts_sql
from gapwatch.sources.tables import read_optional
from gapwatch.streaming.closing import VERDICT_COLUMNS, Closing, close_days
from gapwatch.streaming.sources import check_log_files, check_log_stream, read_if_exists
from gapwatch.workspace import run_folder

ALLOWANCES = "tbl_name string, allowance bigint"


def lateness_allowances(checks: DataFrame, percent: int = 95) -> DataFrame:
    """Per table the smallest delay, in microseconds, that ``percent`` of its checks do not exceed; never below zero.

    The delay of that rank is found exactly without sorting a table's checks:
    counts of coarse delays tell in which of them it lies, and only that one is
    looked at more closely, twice.  So a task has some thousand counts of a
    table, however often it is checked.
    """
    delay = micros_since_epoch("loaded_at") - micros_since_epoch("check_date")
    once = checks.filter("check_date IS NOT NULL AND tbl_name IS NOT NULL").dropDuplicates(["check_id"])
    counts = once.groupBy("tbl_name", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        table = Window.partitionBy("tbl_name")
        found = above = None
        for bits in (28, 14, 0):  # about four minutes, 16 milliseconds, one microsecond
            step = F.shiftright("delay", bits).alias("step")
            if found is None:  # the rank follows from the coarse counts, so every delay is read once here
                steps = counts.groupBy("tbl_name", step).agg(F.sum("n").alias("n"))
                steps = steps.withColumn("total", F.sum("n").over(table)).withColumn("rank", F.expr(f"(total * {percent} + 99) DIV 100"))
            else:
                inside = counts.join(found, "tbl_name").filter(F.shiftright("delay", above) == F.col("above"))
                steps = inside.groupBy("tbl_name", "rank", step).agg(F.sum("n").alias("n"))
            steps = steps.withColumn("so_far", F.sum("n").over(table.orderBy("step")))
            there = (F.col("so_far") >= F.col("rank")) & (F.col("so_far") - F.col("n") < F.col("rank"))
            left = F.col("rank") - F.col("so_far") + F.col("n")
            found = steps.filter(there).select("tbl_name", left.alias("rank"), F.col("step").alias("above"))
            above = bits
        result = found.select("tbl_name", F.greatest("above", F.lit(0)).cast("bigint").alias("allowance"))
        # One short row for each table, fixed before the counts are let go.
        return result.checkpoint()
    finally:
        counts.unpersist()


def stream_daily_verdict_late_policy(
    spark: SparkSession,
    folder: str,
    base: str | None = None,
    allowances: DataFrame | None = None,
    log_ended: bool = True,
) -> DataFrame:
    """Verdict per day, emitted once when the allowance of every table has passed; later checks are not counted.

    ``allowances`` (tbl_name, allowance in microseconds) default to those of
    the log as it is on the first run and then stay as they are, kept beside the
    checkpoint.  While the log still grows, pass ``log_ended=False``: a day then
    stays open until checks have landed that are later than its last allowance.
    """
    base = base or run_folder(spark, "stream_daily_verdict_late_policy")
    kept = os.path.join(base, "allowances")
    if read_if_exists(spark, kept, ALLOWANCES) is None:
        if allowances is None:
            log = check_log_files(spark, folder)
            if log is None:
                return spark.createDataFrame([], VERDICT_COLUMNS)
            allowances = lateness_allowances(log)
        allowances.write.parquet(kept)
    allowances = spark.read.schema(ALLOWANCES).parquet(kept)
    longest = dt.timedelta(microseconds=allowances.agg(F.max("allowance")).first()[0] or 0)

    # Each row of the stream brings its table's allowance along.
    source = check_log_stream(spark, folder).join(allowances, "tbl_name", "left")
    day_end = micros_since_epoch(day_start(F.date_add(F.to_date("check_date"), 1)))
    rule = Closing(
        F.to_date("check_date"),
        lambda day: day_start(F.date_add(day, 1)) + F.lit(longest),
        "check_day",
        T.DateType(),
        counts=micros_since_epoch("loaded_at") < day_end + F.coalesce("allowance", F.lit(0)),
    )
    registry = read_optional(spark, folder, "monitored_tables")
    verdicts = close_days(spark, source, registry, base, rule, whole_span=True, log_ended=log_ended)
    if verdicts is None:
        return spark.createDataFrame([], VERDICT_COLUMNS)
    return verdicts.select("check_day", "status", "reason", "no_data_tables", "error_data_tables")


# --- reference SQL (DuckDB), an independent statement of the same results ---

_DELAYS = """
  SELECT tbl_name, epoch_us(loaded_at) - epoch_us(check_date) AS delay
  FROM (SELECT DISTINCT * FROM check_log) c WHERE check_date IS NOT NULL
"""
LATENESS_ALLOWANCES_SQL = f"""
SELECT tbl_name, greatest(list_sort(list(delay))[(count(*) * 95 + 99) // 100], 0) AS allowance
FROM ({_DELAYS}) d WHERE tbl_name IS NOT NULL GROUP BY tbl_name
"""
_COUNTED_LOG = f"""
  SELECT c.* FROM check_log c LEFT JOIN ({LATENESS_ALLOWANCES_SQL}) a USING (tbl_name)
  WHERE epoch_us(loaded_at) < epoch_us(CAST(CAST(check_date AS DATE) + 1 AS TIMESTAMP)) + coalesce(allowance, 0)
"""
STREAM_DAILY_VERDICT_LATE_POLICY_SQL = f"""
SELECT check_day, status, reason, no_data_tables, error_data_tables FROM ({verdicts_sql(joined_sql(_COUNTED_LOG))}) v
"""
