"""The checks themselves: did each dated warehouse table receive its data, day by day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch import schemas as S
from gapwatch.functions.times import day_start
from gapwatch.sources import sinks
from gapwatch.workspace import run_folder

#: File, name in the log, and date column of each checked table.
CHECKED_TABLES = (
    ("orders", "DWH.ORDERS", "o_orderdate"),
    ("lineitem", "DWH.LINEITEM", "l_shipdate"),
    ("events", "DWH.EVENTS", "ts"),
)


def daily_row_counts(rows: DataFrame, name: str, date_column: str) -> DataFrame:
    """Rows per day of one table; rows without a date count nowhere."""
    day = F.to_date(date_column)
    counted = rows.filter(F.col(date_column).isNotNull()).groupBy(day.alias("data_day")).agg(F.count(F.lit(1)).alias("data_rows"))
    return counted.select(F.lit(name).alias("tbl_name"), "data_day", "data_rows")


def with_empty_days(counts: DataFrame) -> DataFrame:
    """The counts of every day from a table's first to its last, days without rows included."""
    span = counts.groupBy("tbl_name").agg(F.min("data_day").alias("lo"), F.max("data_day").alias("hi"))
    days = span.select("tbl_name", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("data_day"))
    return days.join(counts, ["tbl_name", "data_day"], "left").withColumn("data_rows", F.coalesce("data_rows", F.lit(0)).cast("bigint"))


def as_check_log(results: DataFrame) -> DataFrame:
    """Check results (tbl_name, check_day, status, note) as rows of the check log.

    Each is made at 00:00 of its check day and has an id that a rerun with the same status repeats.
    """
    at = day_start(F.col("check_day"))
    return results.select(
        F.xxhash64("tbl_name", "check_day", "status").alias("check_id"),
        "tbl_name",
        "status",
        at.alias("check_date"),
        "note",
        F.lit(None).cast("string").alias("data_non_exists_time"),
        at.alias("loaded_at"),
        "check_day",
    )


def check_warehouse_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every dated warehouse table for each of its days and log the results for the alert.

    A check refers to the data of the day before it.  The log is written to
    ``out``/check_log.parquet by check day, where the daily jobs can read it; a
    rerun replaces the days that it checks.
    """
    out = out or run_folder(spark, "check_warehouse_tables")
    counts = None
    for file, name, date_column in CHECKED_TABLES:
        rows = spark.read.parquet(os.path.join(folder, f"{file}.parquet")).select(date_column)
        counted = daily_row_counts(rows, name, date_column)
        counts = counted if counts is None else counts.unionByName(counted)
    results = with_empty_days(counts).select(
        "tbl_name",
        F.date_add("data_day", 1).alias("check_day"),
        "data_day",
        F.when(F.col("data_rows") > 0, S.HAS_DATA).otherwise(S.NO_DATA).alias("status"),
        "data_rows",
    )
    results = results.persist()  # one row for each table and day
    note = F.format_string("%d rows dated %s", "data_rows", F.date_format("data_day", "yyyy-MM-dd"))
    sinks.write_checks(as_check_log(results.withColumn("note", note)), os.path.join(out, "check_log.parquet"))
    return results


# --- reference SQL (DuckDB), an independent statement of the same results ---

CHECK_WAREHOUSE_TABLES_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS tbl_name, d + 1 AS check_day, d AS data_day,
       CASE WHEN n > 0 THEN 'HAS_DATA' ELSE 'NO_DATA' END AS status, coalesce(n, 0) AS data_rows
FROM (SELECT CAST(unnest(generate_series(CAST(min({column}) AS DATE), CAST(max({column}) AS DATE), INTERVAL 1 DAY)) AS DATE) AS d
      FROM {file}) s
LEFT JOIN (SELECT CAST({column} AS DATE) AS d, count(*) AS n FROM {file} GROUP BY 1) c USING (d)
"""
    for file, name, column in CHECKED_TABLES
)
