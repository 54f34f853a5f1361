"""What was known of a day's checks at each moment, since many of them land late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch import schemas as S
from gapwatch.functions.cron import with_cron_match
from gapwatch.functions.times import data_date_sql
from gapwatch.operators import checks as C


def known_states(rows: DataFrame, registry: DataFrame | None, since: str, tasks: int | None = None) -> DataFrame:
    """How each monitored table's day stood from every value of column ``since`` on.

    ``rows`` are checks with their check_day and the moment ``since`` which each
    is known.  Returns check_day, tbl_name, ``since``, alerts (its latest known
    failure is an unexcused finding) and recovered (it also has a later passing
    check, known or not).  Checks are combined per moment before they meet the
    registry, so a table's day has one row for each moment at which something landed.
    ``tasks`` is as for ``checks.table_days``.
    """
    groups = rows.groupBy("check_day", "tbl_name", "data_non_exists_time", since).agg(
        F.expr(f"min(CASE WHEN {C.FAILING_SQL} THEN {C.PARTIAL_KEY_SQL} END)").alias("part"),
        F.max(F.when(F.col("status") == S.HAS_DATA, F.col("check_date"))).alias("last_pass"),
    )
    if tasks:
        groups = groups.repartition(tasks, "tbl_name")
    landed = C.with_registry(groups, registry).groupBy("check_day", "tbl_name", since).agg(
        F.expr(f"min(CASE WHEN part IS NOT NULL THEN {C.LATEST_KEY_SQL} END)").alias("latest"),
        F.max("last_pass").alias("last_pass"),
    )
    table_day = Window.partitionBy("check_day", "tbl_name")
    known = landed.withColumn("latest", F.min("latest").over(table_day.orderBy(since))).withColumn("last_pass", F.max("last_pass").over(table_day))
    known = known.select("check_day", "tbl_name", since, "last_pass", "latest.status", "latest.schedule", "latest.check_date")
    judged = with_cron_match(known, "schedule", data_date_sql("check_date"), "excused")
    alerts = F.coalesce(F.col("status").isin(*S.FINDING_STATUSES) & ~F.col("excused"), F.lit(False))
    later_pass = F.coalesce(F.col("last_pass") > F.col("check_date"), F.lit(False))
    return judged.select("check_day", "tbl_name", since, alerts.alias("alerts"), (alerts & later_pass).alias("recovered"))
