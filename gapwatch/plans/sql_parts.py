"""Shared fragments of the DuckDB reference SQL that tests compare the Spark jobs with.

They state the results in the most direct way (fan-out joins, window
top-1, brute-force scans), independent of how the Spark plans compute them.
"""

from __future__ import annotations

from gapwatch.functions.cron import cron_match_sql



def joined_sql(log: str = "check_log", registry: bool = True, registry_table: str = "monitored_tables") -> str:
    """Every log row of a monitored table with its resolved schedule (registry rows repeat as listed)."""
    if not registry:
        return f"""
  SELECT CAST(c.check_date AS DATE) AS check_day, c.check_id, c.tbl_name, c.status, c.check_date, c.note,
         c.loaded_at, c.data_non_exists_time AS schedule
  FROM ({log}) c WHERE c.check_date IS NOT NULL AND c.tbl_name IS NOT NULL
"""
    return f"""
  SELECT CAST(c.check_date AS DATE) AS check_day, c.check_id, c.tbl_name, c.status, c.check_date, c.note,
         c.loaded_at, coalesce(r.data_non_exists_time, c.data_non_exists_time) AS schedule
  FROM ({log}) c JOIN {registry_table} r ON c.tbl_name = r.full_tbl_schema_name
  WHERE c.check_date IS NOT NULL
"""


def latest_failures_sql(joined: str) -> str:
    return f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY check_day, tbl_name ORDER BY check_date DESC,
           status ASC NULLS LAST, schedule ASC NULLS LAST, note ASC NULLS LAST) AS rn
    FROM ({joined}) j WHERE status IS NOT NULL AND status <> 'HAS_DATA') x
  WHERE rn = 1
"""


def findings_sql(joined: str) -> str:
    return f"""
  SELECT check_day, tbl_name, status, check_date, schedule AS data_non_exists_time,
         check_date - INTERVAL 1 DAY AS data_date,
         CASE WHEN {cron_match_sql('schedule', 'check_date - INTERVAL 1 DAY')} THEN 'MATCH' ELSE 'UNMATCH' END
           AS schedule_result
  FROM ({latest_failures_sql(joined)}) l WHERE status IN ('NO_DATA', 'ERROR_DATA')
"""


SPAN_SQL = """
  SELECT CAST(unnest(generate_series(CAST(min(check_date) AS DATE), CAST(max(check_date) AS DATE),
         INTERVAL 1 DAY)) AS DATE) AS check_day
  FROM check_log
"""



def verdicts_sql(joined: str, span: str = SPAN_SQL) -> str:
    """Verdict per day of ``span`` from the monitored rows ``joined``."""
    return f"""
  WITH d AS ({span}),
  j AS (SELECT check_day, count(*) AS n,
               count(*) FILTER (WHERE status IS NOT NULL AND status <> 'HAS_DATA') AS nf
        FROM ({joined}) x GROUP BY check_day),
  u AS (SELECT check_day,
          list_sort(list_distinct(list(tbl_name) FILTER (WHERE status = 'NO_DATA'))) AS nd,
          list_sort(list_distinct(list(tbl_name) FILTER (WHERE status = 'ERROR_DATA'))) AS ed
        FROM ({findings_sql(joined)}) f WHERE schedule_result = 'UNMATCH' GROUP BY check_day),
  v AS (SELECT d.check_day, coalesce(j.n, 0) AS n, coalesce(j.nf, 0) AS nf,
               coalesce(u.nd, []::VARCHAR[]) AS nd, coalesce(u.ed, []::VARCHAR[]) AS ed
        FROM d LEFT JOIN j USING (check_day) LEFT JOIN u USING (check_day))
  SELECT check_day,
    CASE WHEN n = 0 THEN 'NO_DATA' WHEN len(ed) > 0 THEN 'ERROR_DATA' WHEN len(nd) > 0 THEN 'NO_DATA' ELSE 'OK' END
      AS status,
    CASE WHEN n = 0 THEN 'NO_CHECKS' WHEN len(ed) + len(nd) > 0 THEN 'ALERT'
         WHEN nf = 0 THEN 'NO_FAILURES' ELSE 'SUPPRESSED' END AS reason,
    CASE WHEN n = 0 THEN 'Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày ' || strftime(check_day, '%Y-%m-%d')
         WHEN len(ed) + len(nd) > 0 THEN 'TH2: Spark phát hiện vấn đề dữ liệu trong ngày ' || strftime(check_day, '%Y-%m-%d')
         WHEN nf = 0 THEN 'Data OK'
         ELSE 'No failure of ' || strftime(check_day, '%Y-%m-%d') || ' needs attention' END AS message,
    CASE WHEN n = 0 THEN ['No data quality check records found for ' || strftime(check_day, '%Y-%m-%d')] ELSE nd END
      AS no_data_tables,
    CASE WHEN n = 0 THEN []::VARCHAR[] ELSE ed END AS error_data_tables
  FROM v
"""


def text_alerts_sql(verdicts: str) -> str:
    """Plain-text alerts of the verdict rows ``verdicts`` (reasons NO_CHECKS and ALERT)."""
    return f"""
  SELECT check_day, reason,
    CASE WHEN reason = 'NO_CHECKS'
         THEN '[DWH_ALERT][TH1] Chưa có dữ liệu kiểm tra table trong ngày ' || strftime(check_day, '%Y-%m-%d')
         ELSE '[DWH_ALERT][TH1] Data Quality Alert [' || strftime(check_day, '%Y-%m-%d') || ']' END AS subject,
    CASE WHEN reason = 'NO_CHECKS'
         THEN 'TH1: Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày ' || strftime(check_day, '%Y-%m-%d') || '.'
         ELSE 'TH1: Spark phát hiện vấn đề dữ liệu trong ngày ' || strftime(check_day, '%Y-%m-%d') || '.' || chr(10) || chr(10)
              || array_to_string(list_filter([
                   CASE WHEN len(no_data_tables) > 0 THEN 'Status = NO_DATA' || chr(10) || 'Danh sách bảng thiếu dữ liệu:'
                        || chr(10) || array_to_string(no_data_tables, chr(10)) END,
                   CASE WHEN len(error_data_tables) > 0 THEN 'Status = ERROR_DATA' || chr(10) || 'Danh sách bảng có dữ liệu lỗi:'
                        || chr(10) || array_to_string(error_data_tables, chr(10)) END], lambda x: x IS NOT NULL),
                 chr(10) || chr(10)) END AS body
  FROM ({verdicts}) v WHERE reason IN ('NO_CHECKS', 'ALERT')
"""


def html_alerts_sql(docs: str, fallback: str = "2025-06-01") -> str:
    """HTML alerts of parsed verdict documents ``docs`` (columns message, no_data_tables, error_data_tables)."""

    def esc(x: str) -> str:
        return f"replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"

    def items(a: str) -> str:
        return f"array_to_string(list_transform({a}, lambda t: '<li>' || {esc('t')} || '</li>'), '')"

    return f"""
  WITH x AS (SELECT *, coalesce(message, '') AS msg, coalesce(no_data_tables, []::VARCHAR[]) AS nd,
                    coalesce(error_data_tables, []::VARCHAR[]) AS ed FROM ({docs}) d),
  y AS (SELECT *, coalesce(nullif(regexp_extract(msg, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), ''), '{fallback}') AS alert_date,
               (len(nd) = 1 AND coalesce(contains(nd[1], 'No data quality check records found'), false)) AS sentinel
        FROM x WHERE len(nd) > 0 OR len(ed) > 0)
  SELECT *,
    CASE WHEN sentinel THEN '[DWH_ALERT][TH2] Chưa có dữ liệu kiểm tra table trong ngày ' || alert_date
         ELSE '[DWH_ALERT][TH2] Data Quality Alert [' || alert_date || ']' END AS subject,
    CASE WHEN sentinel THEN '<h1>' || {esc('msg')} || '</h1>'
         ELSE '<h1>' || {esc('msg')} || '</h1>'
           || CASE WHEN len(nd) > 0 THEN '<h2>Status = NO_DATA</h2><p>Danh sách bảng thiếu dữ liệu:</p><ul>'
                   || {items('nd')} || '</ul>' ELSE '' END
           || CASE WHEN len(ed) > 0 THEN '<h2>Status = ERROR_DATA</h2><p>Danh sách bảng có dữ liệu lỗi:</p><ul>'
                   || {items('ed')} || '</ul>' ELSE '' END END AS html
  FROM y
"""


JOINED_SQL = joined_sql()
LATEST_FAILURES_SQL = latest_failures_sql(JOINED_SQL)
FINDINGS_SQL = findings_sql(JOINED_SQL)
VERDICTS_SQL = verdicts_sql(JOINED_SQL)
