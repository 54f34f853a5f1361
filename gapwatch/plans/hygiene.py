"""Data-quality reports about the check log and registry themselves.

These explain why the alert says what it says: rows it cannot use,
re-delivered rows, unknown statuses, late rows, registry duplicates and
names that almost match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch import schemas as S
from gapwatch.operators import checks as C
from gapwatch.functions.times import day_start, micros_since_epoch
from gapwatch.sources.tables import read_check_log, read_registry


def check_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows the check cannot use (no table name, no time or no status), with their reasons."""
    log = read_check_log(spark, folder)
    reasons = F.array(
        F.when(F.col("tbl_name").isNull(), F.lit("NO_TABLE")),
        F.when(F.col("check_date").isNull(), F.lit("NO_TIME")),
        F.when(F.col("status").isNull(), F.lit("NO_STATUS")),
    )
    bad = log.filter(F.col("tbl_name").isNull() | F.col("check_date").isNull() | F.col("status").isNull())
    return (
        bad.select("check_id", F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"), "loaded_at")
        .dropDuplicates(["check_id"])
    )


def duplicate_check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Checks the loader delivered more than once (same check_id), with their number of copies."""
    log = read_check_log(spark, folder)
    return (
        log.groupBy("check_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("tbl_name").alias("tbl_name"),
            F.first("check_date").alias("check_date"),
            F.first("loaded_at").alias("loaded_at"),
        )
        .filter(F.col("copies") >= 2)
    )


def status_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every status string with its checks and tables, flagging those the alert does not understand."""
    log = read_check_log(spark, folder)
    return log.groupBy("status").agg(
        F.count(F.lit(1)).alias("checks"),
        F.countDistinct("tbl_name").alias("tables"),
    ).withColumn("known", F.coalesce(F.col("status").isin(*S.KNOWN_STATUSES), F.lit(False)))


def late_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that landed after their day had ended (LATE) or that are stamped after they landed (FUTURE)."""
    log = read_check_log(spark, folder).filter(F.col("check_date").isNotNull())
    next_midnight = day_start(F.date_add(F.to_date("check_date"), 1))
    kind = F.when(F.col("loaded_at") >= next_midnight, F.lit("LATE")).when(
        F.col("check_date") > F.col("loaded_at"), F.lit("FUTURE")
    )
    delay = F.timestamp_diff("SECOND", F.col("check_date"), F.col("loaded_at"))
    return (
        log.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("check_id", "tbl_name", "check_date", "loaded_at", "kind", delay.cast("bigint").alias("delay_seconds"))
        .dropDuplicates(["check_id"])
    )


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Registry names listed more than once, and whether their schedules disagree (NULL counts)."""
    reg = read_registry(spark, folder).filter(F.col("full_tbl_schema_name").isNotNull())
    agg = reg.groupBy("full_tbl_schema_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sort_array(F.collect_set("data_non_exists_time")).alias("schedules"),
        F.max(F.col("data_non_exists_time").isNull().cast("int")).alias("has_null"),
    )
    return agg.filter(F.col("entries") >= 2).select(
        "full_tbl_schema_name",
        "entries",
        "schedules",
        ((F.size("schedules") + F.col("has_null")) >= 2).alias("conflicting"),
    )


def never_checked_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Registered names that no check row carries exactly; ``near_match`` when one differs by case or spaces."""
    log, reg = read_check_log(spark, folder), read_registry(spark, folder)
    logged = log.filter(F.col("tbl_name").isNotNull()).select("tbl_name").distinct()
    names = reg.filter(F.col("full_tbl_schema_name").isNotNull()).select("full_tbl_schema_name").distinct()
    never = names.join(logged, names["full_tbl_schema_name"] == logged["tbl_name"], "left_anti")
    near = logged.select(F.upper(F.trim("tbl_name")).alias("norm")).distinct().withColumn("near_match", F.lit(True))
    return (
        never.withColumn("norm", F.upper(F.trim("full_tbl_schema_name")))
        .join(near, "norm", "left")
        .select("full_tbl_schema_name", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def unregistered_checked_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Checked table names with no exact registry entry, silently ignored by the verdict."""
    log, reg = read_check_log(spark, folder), read_registry(spark, folder)
    per_name = (
        log.filter(F.col("tbl_name").isNotNull())
        .groupBy("tbl_name")
        .agg(F.count(F.lit(1)).alias("checks"), F.count_if(C.is_failing()).alias("failing_checks"))
    )
    names = reg.filter(F.col("full_tbl_schema_name").isNotNull()).select("full_tbl_schema_name").distinct()
    # Names are told apart by counting, not by a join, which Spark would move down to the raw checks.
    none = F.lit(0).cast("bigint")
    listed = names.select(F.col("full_tbl_schema_name").alias("tbl_name"), none.alias("checks"), none.alias("failing_checks"), F.lit(True).alias("listed"))
    unregistered = (
        per_name.withColumn("listed", F.lit(False))
        .unionByName(listed)
        .groupBy("tbl_name")
        .agg(F.sum("checks").alias("checks"), F.sum("failing_checks").alias("failing_checks"), F.max("listed").alias("listed"))
        .filter(~F.col("listed"))
    )
    candidates = names.groupBy(F.upper(F.trim("full_tbl_schema_name")).alias("norm")).agg(
        F.min("full_tbl_schema_name").alias("registry_candidate")
    )
    return (
        unregistered.withColumn("norm", F.upper(F.trim("tbl_name")))
        .join(candidates, "norm", "left")
        .select("tbl_name", "checks", "failing_checks", "registry_candidate")
    )


def check_run_window(spark: SparkSession, folder: str) -> DataFrame:
    """When the checker ran each day: first and last check, distinct checks and tables."""
    log = C.all_days(read_check_log(spark, folder))
    # Counted one after the other: two distinct counts in one aggregate keep each check twice in a task's memory.
    checks = log.select("check_day", "check_id").distinct().groupBy("check_day").agg(F.count("check_id").alias("checks"))
    per_table = log.groupBy("check_day", "tbl_name").agg(F.min("check_date").alias("first"), F.max("check_date").alias("last"))
    days = per_table.groupBy("check_day").agg(
        F.min("first").alias("first_check"), F.max("last").alias("last_check"), F.count("tbl_name").alias("tables")
    )
    return days.join(checks, "check_day").select("check_day", "first_check", "last_check", "checks", "tables")


def top_checked_tables(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` tables with most distinct checks each day (ties by name)."""
    log = C.all_days(read_check_log(spark, folder)).filter(F.col("tbl_name").isNotNull())
    counts = log.groupBy("check_day", "tbl_name").agg(F.countDistinct("check_id").alias("checks"))
    rank = F.row_number().over(Window.partitionBy("check_day").orderBy(F.desc("checks"), F.asc("tbl_name")))
    return (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("check_day", F.col("rank").cast("int").alias("rank"), "tbl_name", "checks")
    )


def approx_tables_per_day(spark: SparkSession, folder: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct tables checked and failing per day, from mergeable HLL sketches.

    Each task keeps one small sketch per day, so the shuffle carries sketches,
    not names; small counts come out exact.
    """
    log = C.all_days(read_check_log(spark, folder))
    failing = F.when(C.is_failing(), F.col("tbl_name"))
    return log.groupBy("check_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("tbl_name", lg_config_k)).alias("tables_checked"),
        F.hll_sketch_estimate(F.hll_sketch_agg(failing, lg_config_k)).alias("tables_failing"),
    )


def approx_load_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p95 / p99 of the delay from check to landing, per day, in seconds."""
    log = C.all_days(read_check_log(spark, folder)).dropDuplicates(["check_id"])
    delay = (micros_since_epoch("loaded_at") - micros_since_epoch("check_date")) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return log.groupBy("check_day").agg(q.alias("q")).select(
        "check_day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


# --- reference SQL (DuckDB), an independent statement of the same results ---

CHECK_ROW_QUARANTINE_SQL = """
SELECT DISTINCT check_id,
  list_filter([CASE WHEN tbl_name IS NULL THEN 'NO_TABLE' END, CASE WHEN check_date IS NULL THEN 'NO_TIME' END,
               CASE WHEN status IS NULL THEN 'NO_STATUS' END], lambda x: x IS NOT NULL) AS reasons, loaded_at
FROM check_log WHERE tbl_name IS NULL OR check_date IS NULL OR status IS NULL
"""

DUPLICATE_CHECK_ROWS_SQL = """
SELECT check_id, count(*) AS copies, any_value(tbl_name) AS tbl_name, any_value(check_date) AS check_date,
       any_value(loaded_at) AS loaded_at
FROM check_log GROUP BY check_id HAVING count(*) >= 2
"""

STATUS_VOCABULARY_SQL = """
SELECT status, count(*) AS checks, count(DISTINCT tbl_name) AS tables,
       coalesce(status IN ('HAS_DATA', 'NO_DATA', 'ERROR_DATA'), false) AS known
FROM check_log GROUP BY status
"""

LATE_CHECKS_SQL = """
SELECT DISTINCT check_id, tbl_name, check_date, loaded_at,
  CASE WHEN loaded_at >= CAST(CAST(check_date AS DATE) + 1 AS TIMESTAMP) THEN 'LATE' ELSE 'FUTURE' END AS kind,
  CAST(trunc((epoch_us(loaded_at) - epoch_us(check_date)) / 1000000) AS BIGINT) AS delay_seconds
FROM check_log
WHERE check_date IS NOT NULL
  AND (loaded_at >= CAST(CAST(check_date AS DATE) + 1 AS TIMESTAMP) OR check_date > loaded_at)
"""

REGISTRY_CONFLICTS_SQL = """
SELECT full_tbl_schema_name, count(*) AS entries,
       coalesce(list_sort(list_distinct(list(data_non_exists_time) FILTER (WHERE data_non_exists_time IS NOT NULL))),
                []::VARCHAR[]) AS schedules,
       count(DISTINCT coalesce(data_non_exists_time, chr(0) || 'null')) >= 2 AS conflicting
FROM monitored_tables WHERE full_tbl_schema_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

NEVER_CHECKED_TABLES_SQL = """
SELECT DISTINCT m.full_tbl_schema_name,
  EXISTS (SELECT 1 FROM check_log c WHERE upper(trim(c.tbl_name, ' ')) = upper(trim(m.full_tbl_schema_name, ' ')))
    AS near_match
FROM monitored_tables m
WHERE m.full_tbl_schema_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM check_log c WHERE c.tbl_name = m.full_tbl_schema_name)
"""

UNREGISTERED_CHECKED_TABLES_SQL = """
SELECT c.tbl_name, count(*) AS checks,
       count(*) FILTER (WHERE c.status IS NOT NULL AND c.status <> 'HAS_DATA') AS failing_checks,
       (SELECT min(m.full_tbl_schema_name) FROM monitored_tables m
        WHERE upper(trim(m.full_tbl_schema_name, ' ')) = upper(trim(c.tbl_name, ' '))) AS registry_candidate
FROM check_log c
WHERE c.tbl_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM monitored_tables m WHERE m.full_tbl_schema_name = c.tbl_name)
GROUP BY c.tbl_name
"""

CHECK_RUN_WINDOW_SQL = """
SELECT CAST(check_date AS DATE) AS check_day, min(check_date) AS first_check, max(check_date) AS last_check,
       count(DISTINCT check_id) AS checks, count(DISTINCT tbl_name) AS tables
FROM check_log WHERE check_date IS NOT NULL GROUP BY 1
"""

TOP_CHECKED_TABLES_SQL = """
WITH c AS (SELECT CAST(check_date AS DATE) AS check_day, tbl_name, count(DISTINCT check_id) AS checks
           FROM check_log WHERE check_date IS NOT NULL AND tbl_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY check_day ORDER BY checks DESC, tbl_name ASC) AS INTEGER) AS rank
      FROM c)
SELECT check_day, rank, tbl_name, checks FROM r WHERE rank <= 10
"""
