"""Outcomes of the daily check on small hand-built logs, including the odd rows the rules must survive."""

import datetime as dt
import os

import pytest
from builders import check, write_tables

from gapwatch import schemas as S
from gapwatch.operators.alerts import text_alerts
from gapwatch.plans import daily, history
from gapwatch.plans.core import evaluate

DAY = dt.date(2025, 4, 14)  # a Monday; its data date is Sunday (weekday 1)


def verdict(spark, checks, registry=(("T", None),), day=DAY):
    c = spark.createDataFrame([(i, *r) for i, r in enumerate(checks)], S.CHECK_LOG_SCHEMA)
    r = None if registry is None else spark.createDataFrame(list(registry), S.REGISTRY_SCHEMA)
    return evaluate(spark, c, r, day).verdicts.collect()[0]


def test_latest_failure_counts_even_after_recovery(spark):
    v = verdict(spark, [check("T", "NO_DATA", "2025-04-14 07:00:00"), check("T", "HAS_DATA", "2025-04-14 09:00:00")])
    assert (v.status, v.reason, v.no_data_tables) == ("NO_DATA", "ALERT", ["T"])


def test_later_failure_wins(spark):
    v = verdict(spark, [check("T", "ERROR_DATA", "2025-04-14 07:00:00"), check("T", "NO_DATA", "2025-04-14 09:00:00")])
    assert (v.no_data_tables, v.error_data_tables) == (["T"], [])


def test_unknown_latest_status_hides_failure(spark):
    v = verdict(spark, [check("T", "NO_DATA", "2025-04-14 07:00:00"), check("T", "WARNING", "2025-04-14 09:00:00")])
    assert (v.status, v.reason) == ("OK", "SUPPRESSED")


def test_same_instant_tie_prefers_error_data(spark):
    v = verdict(spark, [check("T", "NO_DATA", "2025-04-14 07:00:00"), check("T", "ERROR_DATA", "2025-04-14 07:00:00")])
    assert (v.status, v.error_data_tables, v.no_data_tables) == ("ERROR_DATA", ["T"], [])


def test_passing_and_null_statuses_are_no_failures(spark):
    v = verdict(spark, [check("T", "HAS_DATA", "2025-04-14 07:00:00"), check("T", None, "2025-04-14 08:00:00")])
    assert (v.status, v.reason) == ("OK", "NO_FAILURES")


def test_day_is_half_open(spark):
    rows = [check("T", "NO_DATA", "2025-04-14 00:00:00"), check("T", "ERROR_DATA", "2025-04-15 00:00:00")]
    v = verdict(spark, rows)
    assert (v.no_data_tables, v.error_data_tables) == (["T"], [])


def test_unregistered_only_means_no_checks(spark):
    v = verdict(spark, [check("U", "NO_DATA", "2025-04-14 07:00:00"), check("t ", "NO_DATA", "2025-04-14 07:00:00")])
    assert (v.status, v.reason) == ("NO_DATA", "NO_CHECKS")
    assert v.no_data_tables == ["No data quality check records found for 2025-04-14"]
    assert v.error_data_tables == []


def test_row_schedule_is_the_fallback(spark):
    v = verdict(spark, [check("T", "NO_DATA", "2025-04-14 07:00:00", schedule="* * * * 1")])
    assert v.reason == "SUPPRESSED"


def test_malformed_registry_schedule_does_not_fall_back(spark):
    rows = [check("T", "NO_DATA", "2025-04-14 07:00:00", schedule="* * * * 1")]
    v = verdict(spark, rows, registry=[("T", "* * * 1")])
    assert v.reason == "ALERT"


def test_repeated_registry_rows_give_one_finding(spark):
    rows = [check("T", "NO_DATA", "2025-04-14 07:00:00")]
    v = verdict(spark, rows, registry=[("T", None), ("T", None), ("T", "* * * * 5")])
    assert v.no_data_tables == ["T"]


def test_without_registry_every_table_is_monitored(spark):
    v = verdict(spark, [check("U", "ERROR_DATA", "2025-04-14 07:00:00"), check(None, "NO_DATA", "2025-04-14 07:00:00")], registry=None)
    assert (v.error_data_tables, v.no_data_tables) == (["U"], [])


def test_leap_day_data_date(spark):
    v = verdict(spark, [check("T", "NO_DATA", "2024-03-01 07:10:00", schedule="* * 29 2 *")], day=dt.date(2024, 3, 1))
    assert v.reason == "SUPPRESSED"


def test_lists_are_sorted_by_bytes(spark):
    rows = [check(n, "NO_DATA", "2025-04-14 07:00:00") for n in ["b", "B", "a", "É"]]
    v = verdict(spark, rows, registry=[(n, None) for n in ["b", "B", "a", "É"]])
    assert v.no_data_tables == ["B", "a", "b", "É"]


def test_text_alert_layout(spark):
    rows = [check("A&<B", "NO_DATA", "2025-04-14 07:00:00"), check("C", "ERROR_DATA", "2025-04-14 07:00:00")]
    c = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], S.CHECK_LOG_SCHEMA)
    r = spark.createDataFrame([("A&<B", None), ("C", None)], S.REGISTRY_SCHEMA)
    a = text_alerts(evaluate(spark, c, r, DAY).verdicts).collect()[0]
    assert a.subject == "[DWH_ALERT][TH1] Data Quality Alert [2025-04-14]"
    assert a.body == (
        "TH1: Spark phát hiện vấn đề dữ liệu trong ngày 2025-04-14.\n\n"
        "Status = NO_DATA\nDanh sách bảng thiếu dữ liệu:\nA&<B\n\n"
        "Status = ERROR_DATA\nDanh sách bảng có dữ liệu lỗi:\nC"
    )


def test_missing_check_log_gives_no_input(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "in"), registry=[("T", None)])
    v = daily.daily_verdict(spark, folder, DAY, out=os.path.join(scratch, "v")).collect()[0]
    assert (v.status, v.reason, v.no_data_tables, v.error_data_tables) == ("OK", "NO_INPUT", [], [])


def test_verdict_json_keeps_non_ascii_and_replaces_only_its_day(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "in"), checks=[check("T", "NO_DATA", "2025-04-14 07:00:00")], registry=[("T", None)])
    out = os.path.join(scratch, "verdicts")
    daily.daily_verdict(spark, folder, dt.date(2025, 4, 13), out=out).collect()
    daily.daily_verdict(spark, folder, DAY, out=out).collect()
    daily.daily_verdict(spark, folder, DAY, out=out).collect()
    days = sorted(d for d in os.listdir(out) if d.startswith("check_day="))
    assert days == ["check_day=2025-04-13", "check_day=2025-04-14"]
    part = os.path.join(out, "check_day=2025-04-14")
    text = "".join(open(os.path.join(part, f), encoding="utf-8").read() for f in os.listdir(part) if f.endswith(".json"))
    assert "phát hiện" in text and "\\u" not in text
    assert text.count("\n") == 1


def test_rerun_withdraws_a_message_that_no_longer_applies(spark, scratch):
    outbox = os.path.join(scratch, "outbox")
    failing = write_tables(spark, os.path.join(scratch, "a"), checks=[check("T", "NO_DATA", "2025-04-14 07:00:00")], registry=[("T", None)])
    assert daily.daily_text_alert(spark, failing, DAY, outbox=outbox).count() == 1
    fixed = write_tables(spark, os.path.join(scratch, "b"), checks=[check("T", "HAS_DATA", "2025-04-14 07:00:00")], registry=[("T", None)])
    assert daily.daily_text_alert(spark, fixed, DAY, outbox=outbox).count() == 0
    states = [r.state for r in spark.read.parquet(outbox).collect()]
    assert states == ["CLEARED"]


def test_latest_check_policy_clears_a_recovered_table(spark):
    rows = [check("T", "NO_DATA", "2025-04-14 07:00:00"), check("T", "HAS_DATA", "2025-04-14 09:00:00")]
    c = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], S.CHECK_LOG_SCHEMA)
    r = spark.createDataFrame([("T", None)], S.REGISTRY_SCHEMA)
    v = evaluate(spark, c, r, DAY, policy="latest_check").verdicts.collect()[0]
    assert (v.status, v.reason) == ("OK", "SUPPRESSED")


def test_latest_check_policy_keeps_a_failure_tied_with_a_pass(spark):
    rows = [check("T", "HAS_DATA", "2025-04-14 09:00:00"), check("T", "NO_DATA", "2025-04-14 09:00:00")]
    c = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], S.CHECK_LOG_SCHEMA)
    r = spark.createDataFrame([("T", None)], S.REGISTRY_SCHEMA)
    v = evaluate(spark, c, r, DAY, policy="latest_check").verdicts.collect()[0]
    assert v.no_data_tables == ["T"]


def test_route_alerts_treats_null_lists_as_empty(spark):
    from gapwatch.operators.alerts import route_alerts

    df = spark.createDataFrame(
        [(1, None, None), (2, [], ["x"]), (3, ["y"], None), (4, [], [])],
        "id int, no_data_tables array<string>, error_data_tables array<string>",
    )
    assert sorted(r.id for r in route_alerts(df).collect()) == [2, 3]


def test_names_in_html_alerts_are_escaped(spark):
    from gapwatch.operators.alerts import html_alerts

    row = ("NO_DATA", "2024-02-12", ['SHOP."<STOCK>"'], [])
    docs = spark.createDataFrame([row], "status string, message string, no_data_tables array<string>, error_data_tables array<string>")
    html = html_alerts(docs, DAY).collect()[0].html
    assert "&lt;STOCK&gt;" in html and "<STOCK>" not in html


def test_missing_inputs(spark, scratch):
    """No log: nothing is found or sent.  No registry: every logged table is monitored."""
    nothing = write_tables(spark, os.path.join(scratch, "a"), registry=[("T", None)])
    assert daily.daily_text_alert(spark, nothing, DAY).count() == 0
    assert daily.checked_html_alert(spark, nothing, DAY).count() == 0
    assert daily.unexcused_failures(spark, nothing, DAY).count() == 0
    unlisted = write_tables(spark, os.path.join(scratch, "b"), checks=[check("T", "NO_DATA", "2025-04-14 07:00:00")])
    assert [r.tbl_name for r in daily.unexcused_failures(spark, unlisted, DAY).collect()] == ["T"]
    assert history.backfill_verdicts(spark, unlisted).count() == 1


def test_latest_check_does_not_depend_on_the_session_time_zone(spark):
    """02:45 does not exist in New York on this day; it is still earlier than 03:10."""
    rows = [check("T", "NO_DATA", "2025-03-09 02:45:00"), check("T", "ERROR_DATA", "2025-03-09 03:10:00")]
    c = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], S.CHECK_LOG_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert evaluate(spark, c, None, dt.date(2025, 3, 9)).verdicts.collect()[0].error_data_tables == ["T"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
