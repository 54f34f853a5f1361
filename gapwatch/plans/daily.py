"""Jobs for one run day: findings, verdict, and the plain-text and HTML alerts.

The run day defaults to ``RUN_DAY``; pass ``as_of`` to run another day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch import schemas as S
from gapwatch.functions.cron import cron_match_sql
from gapwatch.plans.sql_parts import html_alerts_sql, text_alerts_sql
from gapwatch.operators import alerts as A
from gapwatch.operators import checks as C
from gapwatch.operators import verdicts as V
from gapwatch.operators.documents import current_versions, parse_verdicts
from gapwatch.plans.core import evaluate
from gapwatch.sources import sinks
from gapwatch.sources.files import read_verdict_json
from gapwatch.sources.tables import read_optional, read_verdict_docs
from gapwatch.workspace import run_folder

# Run day of the daily jobs when the caller names none (a Monday).
RUN_DAY = dt.date(2025, 4, 14)
# Alert date used when a stored verdict's message carries no date.
FALLBACK_ALERT_DATE = dt.date(2025, 6, 1)


def _day_eval(spark: SparkSession, folder: str, as_of: dt.date, **kw):
    """Evaluate one day.  Without a log there is nothing to find; without a registry every logged table is monitored."""
    checks = read_optional(spark, folder, "check_log")
    if checks is None:
        checks = spark.createDataFrame([], S.CHECK_LOG_SCHEMA)
    return evaluate(spark, checks, read_optional(spark, folder, "monitored_tables"), as_of, **kw)


def latest_failure_per_table(spark: SparkSession, folder: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Latest failing check of each registered table on the run day, before any schedule excuse.

    Failing means status not NULL and not exactly HAS_DATA, so odd spellings
    and unknown statuses are candidates too; later steps keep only NO_DATA
    and ERROR_DATA.
    """
    ev = _day_eval(spark, folder, as_of)
    return ev.candidates.select("tbl_name", "status", "check_date", "note", "schedule")


def schedule_audit(spark: SparkSession, folder: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """The run day's findings labelled MATCH (gap expected by the schedule) or UNMATCH."""
    ev = _day_eval(spark, folder, as_of)
    return ev.findings.select(
        "check_day", "tbl_name", "status", "check_date", "note", "data_non_exists_time", "data_date", "schedule_result"
    )


def unexcused_failures(spark: SparkSession, folder: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Registered tables whose latest failure on the run day is missing or faulty data not excused."""
    ev = _day_eval(spark, folder, as_of)
    return C.unexcused(ev.findings).select("tbl_name", "status", "check_date", "data_date")


def daily_verdict(spark: SparkSession, folder: str, as_of: dt.date = RUN_DAY, out: str | None = None) -> DataFrame:
    """The whole check job for one day: one verdict row, stored as JSON under ``out``.

    Inputs are read with explicit schemas.  The verdict replaces only the run
    day's earlier verdict in ``out``.  Without any check log the verdict is
    OK / NO_INPUT with empty lists; without a registry every logged table is
    monitored.
    """
    out = out or os.path.join(run_folder(spark, "daily_verdict"), "verdicts")
    checks = read_optional(spark, folder, "check_log")
    if checks is None:
        verdict = V.no_input_verdict(spark, as_of)
    else:
        registry = read_optional(spark, folder, "monitored_tables")
        verdict = evaluate(spark, checks, registry, as_of).verdicts
    sinks.write_verdicts(verdict, out)
    return read_verdict_json(spark, out).filter(F.col("check_day") == F.lit(as_of)).select(*V.VERDICT_COLUMNS)


def daily_text_alert(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = RUN_DAY,
    outbox: str | None = None,
    sender: str = S.DEFAULT_SENDER,
    recipient: str = S.DEFAULT_RECIPIENT,
) -> DataFrame:
    """The self-mailing variant: zero or one plain-text alert for the run day, put in the outbox.

    The outbox partition of the day is replaced on every run; a day that no
    longer alerts gets a CLEARED row that withdraws the earlier message.
    Without any check log nothing is sent and the outbox stays as it is.
    """
    if read_optional(spark, folder, "check_log") is None:
        return spark.createDataFrame([], "check_day date, subject string, body string")
    outbox = outbox or os.path.join(run_folder(spark, "daily_text_alert"), "outbox")
    ev = _day_eval(spark, folder, as_of)
    alerts = A.text_alerts(ev.verdicts)
    rows = sinks.outbox_rows(alerts, ev.spine, S.TEXT_CONTENT_TYPE, sender=sender, recipient=recipient)
    sinks.write_outbox(rows, outbox)
    stored = sinks.pending_messages(sinks.read_written(spark, outbox, sinks.OUTBOX_SCHEMA))
    return stored.filter(F.col("check_day") == F.lit(as_of)).select("check_day", "subject", "body")


def daily_html_alert(
    spark: SparkSession,
    folder: str,
    fallback_date: dt.date = FALLBACK_ALERT_DATE,
    outbox: str | None = None,
    sender: str = S.DEFAULT_SENDER,
    recipient: str = S.DEFAULT_RECIPIENT,
) -> DataFrame:
    """The two-step variant's mail task: stored verdict documents to HTML alerts.

    Takes the current version of each document, alerts when either list is
    non-empty (the status is not consulted) and writes every alert to the
    outbox as text/html.  The check itself is not redone.
    """
    outbox = outbox or os.path.join(run_folder(spark, "daily_html_alert"), "outbox")
    docs = parse_verdicts(current_versions(read_verdict_docs(spark, folder))).filter("parsed")
    alerts = A.html_alerts(docs, fallback_date).select("doc_path", "alert_date", "subject", "html")
    rows = alerts.select(
        F.col("doc_path"),
        F.col("alert_date"),
        F.lit(sender).alias("sender"),
        F.lit(recipient).alias("recipient"),
        "subject",
        F.lit(S.HTML_CONTENT_TYPE).alias("content_type"),
        F.col("html").alias("body"),
    )
    rows.write.mode("overwrite").parquet(outbox)
    return spark.read.parquet(outbox).select("doc_path", "alert_date", "subject", F.col("body").alias("html"))


def checked_html_alert(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = RUN_DAY,
    out: str | None = None,
    sender: str = S.DEFAULT_SENDER,
    recipient: str = S.DEFAULT_RECIPIENT,
) -> DataFrame:
    """The recommended variant end to end: check the day, store the verdict, alert from the stored copy.

    The alert step reads only the stored verdict, so it can be rerun alone.
    Without any check log the verdict is NO_INPUT and nothing is sent.
    """
    out = out or run_folder(spark, "checked_html_alert")
    verdict_path = os.path.join(out, "verdicts")
    daily_verdict(spark, folder, as_of, verdict_path)
    days = V.day_spine(spark, as_of)
    return html_alerts_from_spine(spark, verdict_path, os.path.join(out, "outbox"), days, sender, recipient)


def html_alerts_from_spine(
    spark: SparkSession,
    verdict_path: str,
    outbox: str,
    spine: DataFrame,
    sender: str = S.DEFAULT_SENDER,
    recipient: str = S.DEFAULT_RECIPIENT,
) -> DataFrame:
    """Build HTML alerts for the ``spine`` days from stored verdicts and replace those outbox days.

    Reads nothing but the stored verdicts, so it can be rerun on its own.
    """
    stored = read_verdict_json(spark, verdict_path).join(spine, "check_day", "left_semi")
    alerts = A.html_alerts(stored, FALLBACK_ALERT_DATE).select("check_day", "subject", "html")
    sinks.write_outbox(sinks.outbox_rows(alerts, spine, S.HTML_CONTENT_TYPE, "html", sender, recipient), outbox)
    written = sinks.pending_messages(sinks.read_written(spark, outbox, sinks.OUTBOX_SCHEMA))
    return written.join(spine, "check_day", "left_semi").select("check_day", "subject", F.col("body").alias("html"))


# --- reference SQL (DuckDB), an independent statement of the same results ---

_JOINED_DAY_SQL = """
  SELECT c.tbl_name, c.status, c.check_date, c.note,
         coalesce(r.data_non_exists_time, c.data_non_exists_time) AS schedule
  FROM check_log c JOIN monitored_tables r ON c.tbl_name = r.full_tbl_schema_name
  WHERE c.check_date >= TIMESTAMP '{day} 00:00:00'
    AND c.check_date < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
"""

LATEST_FAILURE_PER_TABLE_SQL = f"""
WITH j AS ({_JOINED_DAY_SQL.format(day=RUN_DAY)}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY tbl_name ORDER BY check_date DESC,
         status ASC NULLS LAST, schedule ASC NULLS LAST, note ASC NULLS LAST) AS rn
  FROM j WHERE status IS NOT NULL AND status <> 'HAS_DATA')
SELECT tbl_name, status, check_date, note, schedule FROM r WHERE rn = 1
"""

SCHEDULE_AUDIT_SQL = f"""
WITH l AS ({LATEST_FAILURE_PER_TABLE_SQL}),
f AS (SELECT *, check_date - INTERVAL 1 DAY AS data_date FROM l WHERE status IN ('NO_DATA', 'ERROR_DATA'))
SELECT DATE '{RUN_DAY}' AS check_day, tbl_name, status, check_date, note,
       schedule AS data_non_exists_time, data_date,
       CASE WHEN {cron_match_sql('schedule', 'data_date')} THEN 'MATCH' ELSE 'UNMATCH' END AS schedule_result
FROM f
"""

UNEXCUSED_FAILURES_SQL = f"""
SELECT tbl_name, status, check_date, data_date FROM ({SCHEDULE_AUDIT_SQL}) a
WHERE schedule_result = 'UNMATCH'
"""

DAILY_VERDICT_SQL = f"""
WITH a AS ({SCHEDULE_AUDIT_SQL}),
j AS ({_JOINED_DAY_SQL.format(day=RUN_DAY)}),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE status IS NOT NULL AND status <> 'HAS_DATA') AS nf FROM j),
u AS (SELECT
        coalesce(list_sort(list_distinct(list(tbl_name) FILTER (WHERE status = 'NO_DATA'))), []::VARCHAR[]) AS nd,
        coalesce(list_sort(list_distinct(list(tbl_name) FILTER (WHERE status = 'ERROR_DATA'))), []::VARCHAR[]) AS ed
      FROM a WHERE schedule_result = 'UNMATCH')
SELECT DATE '{RUN_DAY}' AS check_day,
  CASE WHEN s.n = 0 THEN 'NO_DATA' WHEN len(u.ed) > 0 THEN 'ERROR_DATA'
       WHEN len(u.nd) > 0 THEN 'NO_DATA' ELSE 'OK' END AS status,
  CASE WHEN s.n = 0 THEN 'NO_CHECKS' WHEN len(u.ed) + len(u.nd) > 0 THEN 'ALERT'
       WHEN s.nf = 0 THEN 'NO_FAILURES' ELSE 'SUPPRESSED' END AS reason,
  CASE WHEN s.n = 0 THEN 'Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày {RUN_DAY}'
       WHEN len(u.ed) + len(u.nd) > 0 THEN 'TH2: Spark phát hiện vấn đề dữ liệu trong ngày {RUN_DAY}'
       WHEN s.nf = 0 THEN 'Data OK' ELSE 'No failure of {RUN_DAY} needs attention' END AS message,
  CASE WHEN s.n = 0 THEN ['No data quality check records found for {RUN_DAY}'] ELSE u.nd END AS no_data_tables,
  CASE WHEN s.n = 0 THEN []::VARCHAR[] ELSE u.ed END AS error_data_tables
FROM s, u
"""

DAILY_TEXT_ALERT_SQL = f"SELECT check_day, subject, body FROM ({text_alerts_sql(DAILY_VERDICT_SQL)}) a"

CHECKED_HTML_ALERT_SQL = f"SELECT check_day, subject, html FROM ({html_alerts_sql(DAILY_VERDICT_SQL)}) a"

_CURRENT_DOCS_SQL = """
  SELECT doc_path, written_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY written_at DESC) AS rn FROM verdict_docs) d
  WHERE rn = 1
"""

PARSED_DOCS_SQL = """
  SELECT doc_path, written_at, parsed,
         json_extract_string(b, '$.status') AS status,
         json_extract_string(b, '$.message') AS message,
         from_json(json_extract(b, '$.no_data_tables'), '["VARCHAR"]') AS no_data_tables,
         from_json(json_extract(b, '$.error_data_tables'), '["VARCHAR"]') AS error_data_tables,
         json_extract_string(b, '$.timestamp') AS timestamp
  FROM (SELECT *, CASE WHEN parsed THEN j END AS b
        FROM (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed
              FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM ({docs}) d0) d1) d2) d3
"""

DAILY_HTML_ALERT_SQL = f"""
SELECT doc_path, alert_date, subject, html
FROM ({html_alerts_sql(PARSED_DOCS_SQL.format(docs=_CURRENT_DOCS_SQL) + " WHERE parsed", FALLBACK_ALERT_DATE.isoformat())}) a
"""
