"""The daily check as composable DataFrame plans (no I/O).

``evaluate`` is the one plan behind every verdict: a run day is a range of
one day, a backfill is a range of many, and both give identical rows for a
day because every step is keyed by ``check_day``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators import checks as C
from gapwatch.operators import verdicts as V


class Evaluation:
    """The pieces of one evaluation, lazy DataFrames keyed by check_day, built on first use.

    spine: every day of the range; table_days: per (day, table) counts and
    latest failure; candidates: latest failing check per (day, table), any
    failing status; findings: NO_DATA / ERROR_DATA candidates with data_date
    and MATCH / UNMATCH; verdicts: one verdict per spine day.
    """

    def __init__(self, spine, table_days, lag_days, policy):
        self._spine, self._table_days = spine, table_days
        self._lag_days, self._policy = lag_days, policy

    @cached_property
    def spine(self) -> DataFrame:
        return self._spine()

    @cached_property
    def table_days(self) -> DataFrame:
        return self._table_days()

    @cached_property
    def candidates(self) -> DataFrame:
        return C.latest_failures(self.table_days, self._policy)

    @cached_property
    def findings(self) -> DataFrame:
        return C.schedule_audit(self.candidates, self._lag_days)

    @cached_property
    def verdicts(self) -> DataFrame:
        return V.verdicts_from(self.spine, V.day_outcomes(C.judged_days(self.table_days, self._policy, self._lag_days)))


def evaluate(
    spark: SparkSession,
    checks: DataFrame,
    registry: DataFrame | None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    *,
    lag_days: int = 1,
    spine: DataFrame | None = None,
    policy: str = C.LATEST_FAILURE,
) -> Evaluation:
    """Evaluate the days ``start..end`` (default: the whole span of the log).

    ``registry=None`` monitors every logged table with its row-level schedule.
    ``spine`` overrides the days reported when no ``start`` is given.
    ``lag_days`` is how far before the check its data date lies (0 matches
    the schedule at the check time itself); ``policy`` picks the latest
    failure (default) or the latest check if it failed.
    """
    if start is None:
        given = spine
        make_spine = (lambda: given) if given is not None else (lambda: V.log_day_spine(checks))
        rows = C.all_days(checks)

        def make_days() -> DataFrame:
            return C.table_days(rows, registry, C.task_count(checks))
    else:
        def make_spine() -> DataFrame:
            return V.day_spine(spark, start, end)

        def make_days() -> DataFrame:
            return C.table_days(C.for_days(checks, start, end), registry)

    return Evaluation(make_spine, make_days, lag_days, policy)
