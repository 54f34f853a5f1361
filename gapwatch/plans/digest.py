"""Weekly digests for owners who do not read daily mails."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch import schemas as S
from gapwatch.operators import checks as C
from gapwatch.plans import history
from gapwatch.plans.core import evaluate
from gapwatch.sources import sinks
from gapwatch.sources.tables import read_check_log, read_optional
from gapwatch.workspace import run_folder

COLUMNS = ["week_start", "schema", "no_data_alerts", "error_data_alerts", "excused", "streak_tables", "digest"]


def monday(day: str) -> Column:
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_digests(findings: DataFrame) -> DataFrame:
    """One row per week and schema with findings: their counts, the tables broken for days, and the text for the owner.

    A streak counts in every week that it touches, whole as it is.
    """
    counts = history.schema_counts(findings).groupBy(monday("check_day").alias("week_start"), "schema").agg(
        *(F.sum(c).alias(c) for c in ("no_data_alerts", "error_data_alerts", "excused"))
    )
    weeks = F.sequence(monday("first_day"), monday("last_day"), F.expr("INTERVAL 7 DAY"))
    streaks = (
        history.alert_streaks(C.unexcused(findings))
        .select("tbl_name", F.explode(weeks).alias("week_start"))
        .groupBy("week_start", F.substring_index("tbl_name", ".", 1).alias("schema"))
        .agg(F.sort_array(F.collect_set("tbl_name")).alias("streak_tables"))
    )
    tables = F.coalesce("streak_tables", F.array().cast(T.ArrayType(T.StringType())))
    summary = F.format_string(
        "Week of %s, schema %s: %d alerts for missing data, %d for faulty data, %d gaps excused.",
        F.date_format("week_start", "yyyy-MM-dd"), "schema", "no_data_alerts", "error_data_alerts", "excused",
    )
    broken = F.when(F.size("streak_tables") > 0, F.concat(F.lit("\nBroken for days:\n"), F.array_join("streak_tables", "\n"))).otherwise("")
    return (
        counts.join(streaks, ["week_start", "schema"], "left")
        .withColumn("streak_tables", tables)
        .withColumn("digest", F.concat(summary, broken))
        .select(*COLUMNS)
    )


def alert_digest(
    spark: SparkSession,
    folder: str,
    outbox: str | None = None,
    sender: str = S.DEFAULT_SENDER,
    recipient: str = S.DEFAULT_RECIPIENT,
) -> DataFrame:
    """One digest per week (from Monday) and warehouse schema, put in an outbox of weeks.

    A rerun replaces the digests of every week that the log touches; a week
    that no longer has any gets a CLEARED row that withdraws the earlier ones.
    """
    outbox = outbox or os.path.join(run_folder(spark, "alert_digest"), "outbox")
    ev = evaluate(spark, read_check_log(spark, folder), read_optional(spark, folder, "monitored_tables"))
    findings = ev.findings.persist()  # at most one row for each table and day
    try:
        weeks = ev.spine.select(monday("check_day").alias("week_start")).distinct()
        sinks.write_digests(weekly_digests(findings), weeks, outbox, sender, recipient)
    finally:
        findings.unpersist()
    stored = sinks.pending_messages(sinks.read_written(spark, outbox, sinks.DIGEST_SCHEMA))
    return stored.join(weeks, "week_start", "left_semi").select(*COLUMNS)


# --- reference SQL (DuckDB), an independent statement of the same results ---

ALERT_DIGEST_SQL = f"""
WITH s AS (SELECT *, split_part(tbl_name, '.', 1) AS schema FROM ({history.CONSECUTIVE_ALERT_STREAKS_SQL}) x),
w AS (SELECT CAST(date_trunc('week', check_day) AS DATE) AS week_start, schema,
             CAST(sum(no_data_alerts) AS BIGINT) AS nd, CAST(sum(error_data_alerts) AS BIGINT) AS ed,
             CAST(sum(excused) AS BIGINT) AS excused
      FROM ({history.FAILURES_BY_SCHEMA_SQL}) f GROUP BY 1, 2),
t AS (SELECT w.*, coalesce((SELECT list_sort(list_distinct(list(s.tbl_name))) FROM s
                            WHERE s.schema = w.schema AND s.first_day < w.week_start + 7 AND s.last_day >= w.week_start),
                           []::VARCHAR[]) AS tables FROM w)
SELECT week_start, schema, nd AS no_data_alerts, ed AS error_data_alerts, excused, tables AS streak_tables,
       'Week of ' || strftime(week_start, '%Y-%m-%d') || ', schema ' || schema || ': ' || nd || ' alerts for missing data, '
       || ed || ' for faulty data, ' || excused || ' gaps excused.'
       || CASE WHEN len(tables) > 0 THEN chr(10) || 'Broken for days:' || chr(10) || array_to_string(tables, chr(10)) ELSE '' END AS digest
FROM t
"""
