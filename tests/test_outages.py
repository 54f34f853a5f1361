"""Outages against a plain loop over each table's checks."""

import datetime as dt
import random

from builders import check, write_tables
from pyspark.sql import functions as F

from gapwatch.plans import outages
from gapwatch.sources.tables import read_check_log, read_registry


def weekday_of(schedule):
    """Schedules of this test name a weekday (Saturday=0) or nothing."""
    return None if schedule is None else int(schedule.split()[-1])


def plain(rows, registry):
    """Brute force: one table after the other, one instant after the other."""
    listed, seen = {}, {}
    for name, schedule in registry:
        listed.setdefault(name, []).append(schedule)
    for i, (name, status, at, _, own, _) in enumerate(rows, 1):
        if at is None or name is None or name not in listed:
            continue
        data_weekday = ((at - dt.timedelta(days=1)).isoweekday() + 1) % 7
        excused = [weekday_of(own if s is None else s) == data_weekday for s in listed[name]]
        kind = "pass" if status == "HAS_DATA" else "fail" if status in ("NO_DATA", "ERROR_DATA") and not all(excused) else None
        if kind:
            seen.setdefault(name, {}).setdefault(at, []).append((kind, i, status))
    found = []
    for name, instants in seen.items():
        current = None
        for at in sorted(instants):
            fails = [(i, status) for kind, i, status in instants[at] if kind == "fail"]
            if fails:
                current = current or [at, at, set(), set()]
                current[1] = at
                current[2] |= {i for i, _ in fails}
                current[3] |= {status for _, status in fails}
            elif current:
                found.append((name, current[0], current[1], at, len(current[2]), sorted(current[3])))
                current = None
        if current:
            found.append((name, current[0], current[1], None, len(current[2]), sorted(current[3])))
    return sorted(found, key=str)


def test_equals_a_plain_loop(spark, scratch):
    """Random logs with ties, days without checks and with few or only failures; one table is checked far more often."""
    draw = random.Random(8)
    statuses = ["HAS_DATA", "NO_DATA", "NO_DATA", "ERROR_DATA", "WARNING", None]
    rows = []
    for _ in range(1500):
        name = draw.choice(["hot"] * 6 + ["a", "b", "c", "gone", None])
        day = dt.datetime(2025, 3, 1) + dt.timedelta(days=draw.choice([0, 1, 2, 3, 7, 8, 9, 20]))
        at = day + dt.timedelta(hours=draw.choice([0, 6, 7, 23]), minutes=draw.choice([0, 0, 30]) if name != "hot" else draw.randrange(60))
        schedule = draw.choice([None, None, "* * * * 1", "* * * * 2"])
        rows.append(check(name, draw.choice(statuses), draw.choice([at.isoformat()] * 30 + [None]), schedule=schedule))
    registry = [("hot", None), ("hot", None), ("a", "* * * * 3"), ("b", "* * * * 0"), ("b", None), ("c", None), (None, None)]
    folder = write_tables(spark, scratch, rows, registry)
    got = outages.table_outages(spark, folder)
    assert sorted((tuple(row) for row in got.collect()), key=str) == plain(rows, registry)
    assert len(plain(rows, registry)) > 50


def test_copies_and_partitions_change_nothing(spark, data_dir):
    folder = f"{data_dir}/odd"
    log, registry = read_check_log(spark, folder), read_registry(spark, folder)
    once = outages.outages(outages.check_instants(log, registry))
    twice = outages.outages(outages.check_instants(log.union(log).repartition(7, F.rand(3)), registry.union(registry)))
    assert once.count() > 0 and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_without_a_registry_or_a_log(spark, scratch):
    folder = write_tables(spark, f"{scratch}/a", [check("x", "NO_DATA", "2025-03-01 07:00:00"), check("x", "HAS_DATA", "2025-03-03 07:00:00")])
    assert [row.recovered_at for row in outages.table_outages(spark, folder).collect()] == [dt.datetime(2025, 3, 3, 7)]
    assert outages.table_outages(spark, write_tables(spark, f"{scratch}/b")).collect() == []


def test_a_much_checked_table_is_spread_over_tasks(spark, scratch):
    """With a registry too large to broadcast, the days of one table still go to several tasks."""
    rows = [check("hot", "NO_DATA", f"2025-03-{day:02d} 07:{minute:02d}:00") for day in range(1, 29) for minute in range(10)]
    folder = write_tables(spark, scratch, rows, [("hot", None)])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        instants = outages.check_instants(read_check_log(spark, folder), read_registry(spark, folder))
        tasks = instants.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(task["count"] for task in tasks) == 280 and len(tasks) > 3
