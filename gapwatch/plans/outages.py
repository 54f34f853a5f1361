"""How long tables stayed broken, across days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch import schemas as S
from gapwatch.functions.cron import with_cron_match
from gapwatch.functions.times import data_date_sql
from gapwatch.operators import checks as C
from gapwatch.sources.tables import read_check_log, read_optional


def check_instants(checks: DataFrame, registry: DataFrame | None) -> DataFrame:
    """One row per monitored table and instant at which it failed without excuse or passed.

    Columns: tbl_name, check_day, check_date, failed (a failure outweighs a pass at the
    same instant), failed_checks, and whether data was missing or faulty.  A
    table listed with several schedules fails if one of them does not excuse it.
    """
    rows = C.all_days(checks).filter(F.col("status").isin(*S.KNOWN_STATUSES))
    if registry is None:
        rows = rows.filter(F.col("tbl_name").isNotNull()).withColumn("schedule", F.col("data_non_exists_time"))
    else:
        listed = registry.select(F.col("full_tbl_schema_name").alias("tbl_name"), F.col("data_non_exists_time").alias("listed")).distinct()
        # Checks meet their schedules day by day: by name alone, all of a much-checked table's would land in one task.
        listed = rows.select("tbl_name", "check_day").distinct().join(listed, "tbl_name")
        rows = rows.join(listed, ["tbl_name", "check_day"]).withColumn("schedule", F.coalesce("listed", "data_non_exists_time"))
    rows = with_cron_match(rows, "schedule", data_date_sql("check_date"), "failed", f"(status <> '{S.HAS_DATA}' AND NOT {{m}})")
    return (
        rows.filter(F.col("failed") | (F.col("status") == S.HAS_DATA))
        .groupBy("tbl_name", "check_day", "check_date")
        .agg(
            F.max("failed").alias("failed"),
            F.size(F.collect_set(F.when(F.col("failed"), F.col("check_id")))).alias("failed_checks"),
            F.max(F.col("failed") & (F.col("status") == S.NO_DATA)).alias("missing"),
            F.max(F.col("failed") & (F.col("status") == S.ERROR_DATA)).alias("faulty"),
        )
    )


def as_series(rows: DataFrame, *keys: str) -> DataFrame:
    """Put rows of the same keys into one series of failures, with the passing check that ended it."""
    return rows.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.max("recovered_at").alias("recovered_at"),
        F.sum("failed_checks").alias("failed_checks"),
        F.max("missing").alias("missing"),
        F.max("faulty").alias("faulty"),
    )


def outages(instants: DataFrame) -> DataFrame:
    """Longest series of failing instants of a table with no passing one between them.

    A day's instants are put into series first: failures between the same two
    passes.  Only the series that are open at an end of the day, two at most,
    can go on in other days; these are joined table by table.  So no task has
    more than a day of a table's checks, or two rows for each of its days.
    """
    failed = F.col("failed")
    earlier = Window.partitionBy("tbl_name", "check_day").orderBy("check_date").rowsBetween(Window.unboundedPreceding, -1)
    instants = (
        instants.withColumn("passes", F.count_if(~failed).over(earlier))
        .withColumn("started_at", F.when(failed, F.col("check_date")))
        .withColumn("last_failed_at", F.col("started_at"))
        .withColumn("recovered_at", F.when(~failed, F.col("check_date")))
    )
    in_day = as_series(instants, "tbl_name", "check_day", "passes")
    closed = (F.col("passes") > 0) & F.col("recovered_at").isNotNull()
    before = Window.partitionBy("tbl_name").orderBy("check_day", "passes").rowsBetween(Window.unboundedPreceding, -1)
    across = in_day.filter(~closed).withColumn("recoveries", F.count("recovered_at").over(before))
    across = as_series(across, "tbl_name", "recoveries").drop("recoveries")
    found = in_day.filter(closed).drop("check_day", "passes").unionByName(across).filter(F.col("started_at").isNotNull())
    statuses = F.array_compact(F.array(F.when(F.col("faulty"), S.ERROR_DATA), F.when(F.col("missing"), S.NO_DATA)))
    return found.select("tbl_name", "started_at", "last_failed_at", "recovered_at", "failed_checks", statuses.alias("statuses"))


def table_outages(spark: SparkSession, folder: str) -> DataFrame:
    """How long each monitored table stayed broken: from its first unexcused failure to its next passing check."""
    return outages(check_instants(read_check_log(spark, folder), read_optional(spark, folder, "monitored_tables")))
