"""Next excused moment and schedule lint on small registries with answers worked out by hand."""

import datetime as dt
import os

from builders import write_tables

from gapwatch.plans import schedules

# 2025-06-01 is a Sunday (weekday 1 in the schedule numbering).
CASES = {
    "* * * * 0,1": dt.datetime(2025, 6, 1, 0, 0),
    "30 14 * * *": dt.datetime(2025, 6, 1, 14, 30),
    "5-10 3 * * 6": dt.datetime(2025, 6, 6, 3, 5),
    "0 0 1 1 *": dt.datetime(2026, 1, 1, 0, 0),
    "* * 31 2 *": None,
    "0 0 29 2 *": None,
    "*/5 * * * *": None,
    "* * * *": None,
}


def test_next_excused_time(spark, scratch):
    registry = [(f"T{i}", s) for i, s in enumerate(CASES)] + [("N", None), (None, "* * * * *")]
    folder = write_tables(spark, os.path.join(scratch, "in"), checks=[], registry=registry)
    got = {r.data_non_exists_time: r.next_match for r in schedules.next_excused_time(spark, folder).collect()}
    assert got == {**CASES, None: None}


def test_schedule_lint(spark, scratch):
    # Made-up schedules covering each problem code.
    registry = [("A", "* * * * 0,1"), ("B", "   "), ("C", "* * * *"), ("D", "0 24 * * *"), ("E", "*/5 * * * MON,2"), ("F", "1-2-3 * * * *")]
    folder = write_tables(spark, os.path.join(scratch, "in"), checks=[], registry=registry)
    got = {r.schedule: (r.fields, r.bad_items, r.problem) for r in schedules.schedule_lint(spark, folder).collect()}
    assert got == {
        "* * * * 0,1": (5, [], "OK"),
        "   ": (0, [], "EMPTY"),
        "* * * *": (4, [], "FIELD_COUNT"),
        "0 24 * * *": (5, [], "OUT_OF_RANGE"),
        "*/5 * * * MON,2": (5, ["*/5", "MON"], "BAD_ITEMS"),
        "1-2-3 * * * *": (5, ["1-2-3"], "BAD_ITEMS"),
    }
