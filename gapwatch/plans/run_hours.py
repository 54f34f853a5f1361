"""When to run the daily alert: early enough to help, late enough to have seen the checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.operators import checks as C
from gapwatch.operators import verdicts as V
from gapwatch.operators.arrivals import known_states
from gapwatch.plans.sql_parts import SPAN_SQL, findings_sql, joined_sql
from gapwatch.sources.tables import read_check_log, read_optional

LAST_HOUR = 24
#: The first hourly run that sees a check; those that miss the last run come after it.
FIRST_RUN_SQL = f"""least(greatest(coalesce(
    datediff(to_date(loaded_at), check_day) * 24 + hour(loaded_at) + 1, {LAST_HOUR + 1}), 1), {LAST_HOUR + 1})"""


def alert_run_hour(spark: SparkSession, folder: str) -> DataFrame:
    """For a run at each hour of the day, totals over all days of the log.

    no_checks_days: days of which the run sees no monitored check; alerts: tables
    it reports; recovered: those of them that pass a later check of the day;
    missed: tables that the day's full log reports and the run does not.

    Each table's day adds what changes at an hour, and the totals are running
    sums over the hours, so no row is repeated for every run that sees it.
    """
    checks = read_check_log(spark, folder)
    rows = C.all_days(checks).withColumn("run_hour", F.expr(FIRST_RUN_SQL))
    states = known_states(rows, read_optional(spark, folder, "monitored_tables"), "run_hour", C.task_count(checks))
    table_day = Window.partitionBy("check_day", "tbl_name").orderBy("run_hour")
    at_last = F.last("alerts").over(table_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    states = states.withColumn("found", F.col("alerts") & at_last)
    counts = ("alerts", "recovered", "found")
    for name in counts:
        states = states.withColumn(f"{name}_change", F.col(name).cast("bigint") - F.lag(F.col(name).cast("bigint"), 1, 0).over(table_day))
    by_day = states.groupBy("check_day", "run_hour").agg(*(F.sum(f"{name}_change").alias(name) for name in counts))
    first = F.row_number().over(Window.partitionBy("check_day").orderBy("run_hour")) == 1
    by_hour = by_day.withColumn("days", first.cast("bigint")).groupBy("run_hour").agg(*(F.sum(name).alias(name) for name in (*counts, "days")))
    hours = spark.range(1, LAST_HOUR + 2).select(F.col("id").cast("int").alias("run_hour"))
    so_far = Window.orderBy("run_hour").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.orderBy("run_hour").rowsBetween(1, Window.unboundedFollowing)
    all_days = V.log_day_spine(checks).count()
    totals = hours.join(by_hour, "run_hour", "left").fillna(0).select(
        "run_hour",
        (F.lit(all_days) - F.sum("days").over(so_far)).alias("no_checks_days"),
        F.sum("alerts").over(so_far).alias("alerts"),
        F.sum("recovered").over(so_far).alias("recovered"),
        F.coalesce(F.sum("found").over(later), F.lit(0)).alias("missed"),
    )
    return totals.filter(F.col("run_hour") <= LAST_HOUR)


# --- reference SQL (DuckDB): every run made on its own over the rows that it sees ---

_SEEN_SQL = "SELECT * FROM check_log WHERE loaded_at < CAST(check_date AS DATE) + INTERVAL {hour} HOUR"


def _alerts_sql(joined: str) -> str:
    return f"SELECT check_day, tbl_name, check_date FROM ({findings_sql(joined)}) f WHERE schedule_result = 'UNMATCH'"


ALERT_RUN_HOUR_SQL = f"""
WITH joined AS MATERIALIZED ({joined_sql()}), span AS MATERIALIZED ({SPAN_SQL}), final AS MATERIALIZED ({_alerts_sql("SELECT * FROM joined")})
""" + " UNION ALL ".join(
    f"""
SELECT {hour} AS run_hour,
  (SELECT count(*) FROM span WHERE check_day NOT IN (SELECT check_day FROM ({joined_sql(_SEEN_SQL.format(hour=hour))}) s)) AS no_checks_days,
  count(*) AS alerts,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM joined j WHERE j.check_day = a.check_day AND j.tbl_name = a.tbl_name
                                 AND j.status = 'HAS_DATA' AND j.check_date > a.check_date)) AS recovered,
  (SELECT count(*) FROM final) - count(*) FILTER (WHERE (a.check_day, a.tbl_name) IN (SELECT (check_day, tbl_name) FROM final)) AS missed
FROM ({_alerts_sql(joined_sql(_SEEN_SQL.format(hour=hour)))}) a
"""
    for hour in range(1, LAST_HOUR + 1)
)
