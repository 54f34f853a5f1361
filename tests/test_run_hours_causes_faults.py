"""Run hours, tables that fail together and warehouse faults, against plain statements of the same results."""

import datetime as dt
import os
import random

import pytest
from builders import check, write_tables
from compare import diff

from gapwatch.plans import daily, run_hours, warehouse_faults


def test_each_run_sees_only_what_had_landed(spark, scratch):
    """A failure landed at 07:10 and recovered at 09:30; another one landed only on the next day."""
    log = [
        check("A", "NO_DATA", "2025-03-04 07:00:00", loaded="2025-03-04 07:10:00"),
        check("A", "HAS_DATA", "2025-03-04 09:00:00", loaded="2025-03-04 09:30:00"),
        check("B", "ERROR_DATA", "2025-03-04 08:00:00", loaded="2025-03-05 03:00:00"),
    ]
    folder = write_tables(spark, scratch, log, [("A", None), ("B", None)])
    got = {row.run_hour: tuple(row)[1:] for row in run_hours.alert_run_hour(spark, folder).collect()}
    assert sorted(got) == list(range(1, 25))
    assert got[7] == (1, 0, 0, 2)
    assert got[8] == got[24] == (0, 1, 1, 1)


def plain_groups(days):
    """Compare all pairs, and spread the smallest name until nothing changes."""
    linked = [
        (a, b) for a in days for b in days
        if a != b and len(days[a] & days[b]) >= 3 and 10 * len(days[a] & days[b]) >= 8 * len(days[a] | days[b])
    ]
    group = {name: name for pair in linked for name in pair}
    while any(group[a] < group[b] for a, b in linked):
        for a, b in linked:
            group[b] = min(group[a], group[b])
    sizes = list(group.values())
    return sorted((name, root, sizes.count(root), len(days[name])) for name, root in group.items())


def test_faults_reach_the_alert_and_the_quarantine(spark, data_dir, scratch):
    out = f"{scratch}/faults"
    found = warehouse_faults.check_warehouse_faults(spark, os.path.join(data_dir, "odd"), out).collect()
    days = {(row.tbl_name, row.check_day) for row in found if row.check_day}
    assert spark.read.parquet(f"{out}/check_log.parquet").count() == len(days) > 0
    name, day = min(days)
    verdict = daily.daily_verdict(spark, out, day).first()
    assert verdict.status == "ERROR_DATA" and name in verdict.error_data_tables
    kept = spark.read.parquet(f"{out}/quarantine/orders").selectExpr("explode(faults)").count()
    assert kept == sum(row.faulty_rows for row in found if row.tbl_name == "DWH.ORDERS")
