"""Per-day verdicts: roll a day's findings up into one status with two sorted table lists.

A verdict row per day comes from a *day spine*, so a day without any check of
a registered table still gets its "no checks ran" verdict instead of
vanishing.  Outcomes, first match wins:

=============  ============  ==================================================
reason         status        when
=============  ============  ==================================================
NO_CHECKS      NO_DATA       no check of a registered table on the day
ALERT          ERROR_DATA /  some NO_DATA / ERROR_DATA finding is not excused
               NO_DATA       (ERROR_DATA wins when both lists are non-empty)
NO_FAILURES    OK            no failing check at all
SUPPRESSED     OK            failures, all excused or of an unknown status
=============  ============  ==================================================
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch import schemas as S

VERDICT_COLUMNS = ["check_day", "status", "reason", "message", "no_data_tables", "error_data_tables"]


def day_spine(spark: SparkSession, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive (column ``check_day``)."""
    end = end or start
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("check_day"))


def log_day_spine(checks: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest non-NULL check_date of a log.

    The two bounds are read once, from that column alone, so that whatever
    uses the days later does not go back to the log for them.
    """
    bounds = checks.agg(F.to_date(F.min("check_date")), F.to_date(F.max("check_date"))).first()
    if bounds[0] is None:
        return checks.sparkSession.createDataFrame([], "check_day date")
    return day_spine(checks.sparkSession, *bounds)


def _fmt_sql(template: str, day: str = "check_day") -> str:
    head, tail = template.split("{day}")
    return f"concat('{head}', date_format({day}, 'yyyy-MM-dd'), '{tail}')"


def day_outcomes(judged: DataFrame) -> DataFrame:
    """Per day that has checks: joined check count, failing count and the unexcused lists.

    ``judged`` is ``checks.judged_days``: counts and lists come from the same
    rows in one aggregate, so a verdict reads the log once.
    """
    tables = "sort_array(collect_set(CASE WHEN status = '{}' AND NOT excused THEN tbl_name END))"
    return judged.groupBy("check_day").agg(
        F.expr("sum(checks)").alias("checks"),
        F.expr("sum(failing_checks)").alias("failing_checks"),
        F.expr(tables.format(S.NO_DATA)).alias("nd"),
        F.expr(tables.format(S.ERROR_DATA)).alias("ed"),
    )


def verdicts_from(spine: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Verdict per spine day from ``day_outcomes`` (days without outcomes have no checks)."""
    empty = "CAST(array() AS ARRAY<STRING>)"
    base = spine.join(outcomes, "check_day", "left").selectExpr(
        "check_day",
        f"coalesce(nd, {empty}) AS nd",
        f"coalesce(ed, {empty}) AS ed",
        "coalesce(checks, 0) = 0 AS no_checks",
        "coalesce(failing_checks, 0) = 0 AS no_failures",
    )
    alert = "(size(nd) > 0 OR size(ed) > 0)"
    return base.selectExpr(
        "check_day",
        f"""CASE WHEN no_checks THEN '{S.NO_DATA}' WHEN size(ed) > 0 THEN '{S.ERROR_DATA}'
                 WHEN size(nd) > 0 THEN '{S.NO_DATA}' ELSE '{S.OK}' END AS status""",
        f"""CASE WHEN no_checks THEN '{S.NO_CHECKS}' WHEN {alert} THEN '{S.ALERT}'
                 WHEN no_failures THEN '{S.NO_FAILURES}' ELSE '{S.SUPPRESSED}' END AS reason""",
        f"""CASE WHEN no_checks THEN {_fmt_sql(S.MESSAGE_NO_CHECKS)} WHEN {alert} THEN {_fmt_sql(S.MESSAGE_PROBLEM)}
                 WHEN no_failures THEN '{S.MESSAGE_NO_FAILURES}' ELSE {_fmt_sql(S.MESSAGE_SUPPRESSED)} END AS message""",
        f"CASE WHEN no_checks THEN array({_fmt_sql(S.NO_CHECKS_ITEM)}) ELSE nd END AS no_data_tables",
        f"CASE WHEN no_checks THEN {empty} ELSE ed END AS error_data_tables",
    )


def no_input_verdict(spark: SparkSession, day: dt.date) -> DataFrame:
    """The verdict of a run that found no check log at all: OK, NO_INPUT, empty lists."""
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return day_spine(spark, day).select(
        "check_day",
        F.lit(S.OK).alias("status"),
        F.lit(S.NO_INPUT).alias("reason"),
        F.lit(S.MESSAGE_NO_INPUT).alias("message"),
        empty.alias("no_data_tables"),
        empty.alias("error_data_tables"),
    )
