"""Properties: schedule matching equals a plain-Python statement of the rule on random
schedules, a backfill equals single-day runs, and row order or partitioning change nothing."""

import datetime as dt
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gapwatch import schemas as S
from gapwatch.functions.cron import cron_match
from gapwatch.plans.core import evaluate
from gapwatch.sources.tables import read_check_log, read_registry

WHITESPACE = " \t\u00a0\u2003\n"


def python_rule(schedule, t: dt.datetime) -> bool:
    """The matching rule written plainly in Python."""
    if schedule is None:
        return False
    fields = [f for f in re.split("[" + re.escape(WHITESPACE) + "]+", schedule) if f]
    if len(fields) != 5:
        return False
    values = [t.minute, t.hour, t.day, t.month, (t.weekday() + 2) % 7]
    for field, v in zip(fields, values):
        if field == "*":
            continue
        ok = False
        for item in field.split(","):
            if re.fullmatch("[0-9]+", item) and int(item) == v:
                ok = True
            elif re.fullmatch("[0-9]+-[0-9]+", item):
                a, b = item.split("-")
                ok = ok or int(a) <= v <= int(b)
        if not ok:
            return False
    return True


item = st.one_of(
    st.integers(0, 70).map(str),
    st.tuples(st.integers(0, 60), st.integers(0, 60)).map(lambda p: f"{p[0]}-{p[1]}"),
    st.sampled_from(["*", "*/5", "MON", "", "+2", "-3", "1-2-3", "007", "L", "?"]),
)
field = st.one_of(st.just("*"), st.lists(item, min_size=1, max_size=3).map(",".join))
schedule = st.one_of(
    st.none(),
    st.lists(field, min_size=3, max_size=6).flatmap(
        lambda fs: st.lists(st.sampled_from(WHITESPACE), min_size=len(fs) + 1, max_size=len(fs) + 1).map(
            lambda seps: seps[0] + "".join(f + s for f, s in zip(fs, seps[1:]))
        )
    ),
)
moment = st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2026, 12, 31))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(schedule, moment), min_size=20, max_size=20))
def test_matching_equals_the_plain_rule(spark, cases):
    df = spark.createDataFrame(cases, "s string, t timestamp_ntz")
    got = [r.m for r in df.select(cron_match("s", "t").alias("m")).collect()]
    assert got == [python_rule(s, t) for s, t in cases]


def _verdict_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_equals_single_days(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    checks, registry = read_check_log(spark, folder), read_registry(spark, folder)
    whole = {r.check_day: tuple(r) for r in evaluate(spark, checks, registry).verdicts.collect()}
    for day in (dt.date(2025, 3, 1), dt.date(2025, 3, 18), dt.date(2025, 4, 5), dt.date(2025, 4, 14), dt.date(2025, 5, 31)):
        single = evaluate(spark, checks, registry, day).verdicts.collect()
        assert [tuple(r) for r in single] == [whole[day]]


def test_order_and_partitioning_change_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    checks, registry = read_check_log(spark, folder), read_registry(spark, folder)
    base = _verdict_rows(evaluate(spark, checks, registry).verdicts)
    shuffled = checks.repartition(13).sortWithinPartitions("note")
    assert _verdict_rows(evaluate(spark, shuffled, registry.repartition(5)).verdicts) == base
    assert _verdict_rows(evaluate(spark, checks.coalesce(1), registry).verdicts) == base


def test_lists_never_overlap(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    v = evaluate(spark, read_check_log(spark, folder), read_registry(spark, folder)).verdicts.collect()
    assert all(not set(r.no_data_tables) & set(r.error_data_tables) for r in v)
    assert all(r.status in S.VERDICT_STATUSES for r in v)
