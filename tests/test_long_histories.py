"""Jobs over a long log: what a task sorts or holds stays the same, however many tables and checks there are."""

import re

import pytest
from builders import check, write_tables
from pyspark.sql import functions as F

from gapwatch.operators import checks as C
from gapwatch.plans import accuracy, history, hygiene
from gapwatch.sources.tables import read_check_log, read_registry


@pytest.fixture()
def folder(spark, scratch) -> str:
    rows = [check(f"t{table}", "NO_DATA", f"2025-03-{day:02d} 07:00:00", loaded=f"2025-03-{day:02d} 08:00:00") for table in range(40) for day in range(1, 11)]
    return write_tables(spark, scratch, rows, [(f"t{table}", None) for table in range(40)])


def optimized(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def first_above_each_log_scan(plan: list[str]) -> list[str]:
    """The join or aggregate that the raw checks of each scan of the log meet first."""
    found, depth = [], [re.search(r"[A-Za-z]", line).start() if re.search(r"[A-Za-z]", line) else 10**6 for line in plan]
    for scan in (i for i, line in enumerate(plan) if "Relation" in line and "loaded_at" in line):
        at = depth[scan]
        for i in range(scan - 1, -1, -1):
            if depth[i] < at:
                at = depth[i]
                if node := re.match(r"[ :+-]*(Join|Aggregate)", plan[i]):
                    found.append(node[1])
                    break
    return found


def test_presence_joins_combined_checks_and_reads_the_log_once(spark, folder):
    assert first_above_each_log_scan(optimized(history.check_presence_by_day(spark, folder))) == ["Aggregate"]


def test_partial_days_join_combined_checks(spark, folder):
    assert first_above_each_log_scan(optimized(history.partial_check_days(spark, folder))) == ["Aggregate"]


def test_unregistered_tables_are_found_among_combined_checks(spark, folder):
    assert first_above_each_log_scan(optimized(hygiene.unregistered_checked_tables(spark, folder))) == ["Aggregate"]


def test_run_window_does_not_repeat_checks_to_count_them(spark, folder):
    assert not any("Expand" in line for line in optimized(hygiene.check_run_window(spark, folder)))


def tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_reliability_reads_the_log_once_and_deals_tables_out_by_their_number(spark, folder, monkeypatch):
    assert len(first_above_each_log_scan(optimized(history.table_reliability(spark, folder)))) == 1
    monkeypatch.setattr(C, "ROWS_PER_TASK", 5)
    assert tasks_with_rows(history.evaluate(spark, read_check_log(spark, folder), read_registry(spark, folder)).table_days) > 15


def test_histories_are_dealt_out_by_their_number(spark, folder, monkeypatch):
    monkeypatch.setattr(C, "ROWS_PER_TASK", 5)
    assert tasks_with_rows(accuracy.labels_over_time(read_check_log(spark, folder), read_registry(spark, folder))) > 15
