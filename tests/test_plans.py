"""Plan shape: no Python evaluation, day filters reach the scan, no cartesian joins, combinable top-1."""

import datetime as dt
import os

import pytest

from gapwatch.plans import daily, history, hygiene
from gapwatch.plans.core import evaluate
from gapwatch.sources.tables import read_check_log, read_registry


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [daily.unexcused_failures, daily.latest_failure_per_table, history.recovered_failures, history.time_ties,
     history.latest_check_if_failing, history.hidden_failures, hygiene.top_checked_tables, history.policy_comparison],
)
def test_no_python_and_no_cartesian(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_day_filter_reaches_the_scan(spark, folder):
    ev = evaluate(spark, read_check_log(spark, folder), read_registry(spark, folder), dt.date(2025, 4, 14))
    plan = plan_of(ev.findings)
    assert "PushedFilters: [IsNotNull(check_date), GreaterThanOrEqual(check_date," in plan
    assert "LessThan(check_date," in plan


def test_scan_reads_only_needed_columns(spark, folder):
    ev = evaluate(spark, read_check_log(spark, folder), read_registry(spark, folder), dt.date(2025, 4, 14))
    plan = plan_of(ev.verdicts.select("check_day", "status"))
    assert "loaded_at" not in plan and "check_id" not in plan


def test_latest_failure_combines_before_the_shuffle(spark, folder):
    ev = evaluate(spark, read_check_log(spark, folder), read_registry(spark, folder))
    plan = plan_of(ev.candidates)
    assert "partial_min" in plan
    assert "Window" not in plan


def test_registry_is_deduplicated_before_the_join(spark, folder):
    ev = evaluate(spark, read_check_log(spark, folder), read_registry(spark, folder))
    plan = ev.table_days._jdf.queryExecution().optimizedPlan().toString()
    assert "reg_has_null" in plan


def test_registry_join_sees_combined_rows_only(spark, folder):
    ev = evaluate(spark, read_check_log(spark, folder), read_registry(spark, folder))
    lines = ev.table_days._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(lines) if "Join Inner" in line)
    combine = next(
        i for i, line in enumerate(lines) if i > join and "Aggregate [check_day" in line and "data_non_exists_time" in line
    )
    log_scan = next(i for i, line in enumerate(lines) if "Relation" in line and "loaded_at" in line)
    assert join < combine < log_scan
