"""Allowances for each table, and the stream that waits for them."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from builders import check, write_tables
from compare import diff, duck

from gapwatch.sources.tables import read_check_log
from gapwatch.streaming import late_policy


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_allowance_is_the_exact_rank(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    got = late_policy.lateness_allowances(read_check_log(spark, folder)).collect()
    problem = diff(got, duck(folder).sql(late_policy.LATENESS_ALLOWANCES_SQL).fetchall())
    assert not problem, problem


def test_whole_log_at_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = late_policy.stream_daily_verdict_late_policy(spark, folder).collect()
    problem = diff(got, duck(folder).sql(late_policy.STREAM_DAILY_VERDICT_LATE_POLICY_SQL).fetchall())
    assert not problem, problem


def test_restarts_and_file_layout_change_nothing(spark, data_dir, scratch):
    """The log in landing order, a part of it delivered twice, over four runs of the same stream."""
    source = os.path.join(data_dir, "sf0.001")
    log = pq.read_table(f"{source}/check_log.parquet").sort_by("loaded_at")
    allowances = late_policy.lateness_allowances(read_check_log(spark, source))
    pq.write_table(pq.read_table(f"{source}/monitored_tables.parquet"), f"{scratch}/monitored_tables.parquet")
    emitted = []
    for i in range(4):
        part = log.slice(i * log.num_rows // 4, (i + 1) * log.num_rows // 4 - i * log.num_rows // 4)
        pq.write_table(part, f"{scratch}/check_log-{i}.parquet")
        pq.write_table(part.slice(0, 50), f"{scratch}/check_log-{i}-again.parquet")
        got = late_policy.stream_daily_verdict_late_policy(spark, scratch, f"{scratch}/state", allowances, log_ended=i == 3).collect()
        emitted.append({row.check_day for row in got})
    assert emitted[0] < emitted[3] and emitted[1] <= emitted[2] <= emitted[3]
    problem = diff(got, duck(source).sql(late_policy.STREAM_DAILY_VERDICT_LATE_POLICY_SQL).fetchall())
    assert not problem, problem


def test_a_slow_table_is_waited_for(spark, scratch):
    """SLOW usually lands two days after its day; FAST does not, so its late check does not count."""
    rows = [check("SLOW", "NO_DATA", f"2025-03-{d:02d} 06:00:00", loaded=f"2025-03-{d + 2:02d} 06:00:00") for d in range(1, 21)]
    rows += [check("FAST", "HAS_DATA", f"2025-03-{d:02d} 06:00:00", loaded=f"2025-03-{d:02d} 06:01:00") for d in range(1, 21)]
    rows += [check("FAST", "NO_DATA", "2025-03-05 07:00:00", loaded="2025-03-06 07:00:00")]
    folder = write_tables(spark, scratch, rows, [("SLOW", None), ("FAST", None)])
    got = late_policy.stream_daily_verdict_late_policy(spark, folder).collect()
    assert {row.check_day for row in got} == {dt.date(2025, 3, d) for d in range(1, 21)}
    assert all(row.no_data_tables == ["SLOW"] for row in got)


def test_coarse_delays_are_counted_without_a_join(spark, data_dir, monkeypatch):
    """Only the two closer looks match delays with their tables; the first pass over all delays needs no match."""
    log = read_check_log(spark, os.path.join(data_dir, "odd"))
    join, joins = type(log).join, []
    monkeypatch.setattr(type(log), "join", lambda self, *args, **kw: joins.append(1) or join(self, *args, **kw))
    assert late_policy.lateness_allowances(log).count() > 0
    assert len(joins) == 2
