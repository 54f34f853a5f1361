"""From the raw check log to the day's findings.

The pipeline, per run day (or for every day of a range at once):

1. keep checks whose ``check_date`` falls in the day (``for_days``);
2. per (day, table) keep the latest *failing* check, i.e. status not NULL
   and not exactly ``HAS_DATA``, after matching the table name exactly to
   the registry and resolving its schedule, the registry's winning over the
   row's (``table_days`` / ``latest_failures``); unregistered tables drop out;
3. keep statuses exactly ``NO_DATA`` / ``ERROR_DATA`` and label each finding
   MATCH or UNMATCH against its schedule at the data date, one day before
   the check (``schedule_audit``).

Step 2 is built from aggregates, not windows: the log is first combined per
(day, table, row schedule), each map task folding its own rows, and only
those few rows meet the registry before the final combine per (day, table).
A table checked every few minutes costs one row per task in the shuffle,
however hot it is, and no join ever sees its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch import schemas as S
from gapwatch.functions.cron import with_cron_match
from gapwatch.functions.times import data_date_sql, day_start


def is_failing(status: Column | str = "status") -> Column:
    """A failing check: status not NULL and not exactly ``HAS_DATA`` (case and spaces count)."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (s != F.lit(S.HAS_DATA))


def for_days(checks: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Checks with ``start 00:00 <= check_date < (end or start) + 1 day``, plus ``check_day``.

    The bounds are literals on the bare column, so the filter reaches the
    Parquet scan.  A log stored by ``check_day`` is filtered by that column
    too, so only the days' own folders are read.
    """
    end = end or start
    if "check_day" in checks.columns:
        checks = checks.filter(F.col("check_day").between(F.lit(start), F.lit(end)))
    lo = day_start(start)
    hi = day_start(end + dt.timedelta(days=1))
    return checks.filter((F.col("check_date") >= lo) & (F.col("check_date") < hi)).withColumn(
        "check_day", F.to_date("check_date")
    )


def since_day(checks: DataFrame, start: dt.date) -> DataFrame:
    """Checks from ``start`` 00:00 on, with no upper bound (future-dated rows included)."""
    if "check_day" in checks.columns:
        checks = checks.filter(F.col("check_day") >= F.lit(start))
    return checks.filter(F.col("check_date") >= day_start(start))


def all_days(checks: DataFrame) -> DataFrame:
    """Every check with a time, plus ``check_day``; a re-check past midnight belongs to the next day."""
    return checks.filter(F.col("check_date").isNotNull()).withColumn("check_day", F.to_date("check_date"))


def registry_index(registry: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per registered name (and value of the columns ``also``): its smallest schedule and whether a NULL schedule is listed.

    Repeated registry rows would otherwise fan out the join.  The latest-failure
    tie-break prefers the smallest resolved schedule, which this index gives
    exactly: the smallest registry schedule, or the row's own schedule when a
    registry row for the name has none.
    """
    return (
        registry.filter(F.col("full_tbl_schema_name").isNotNull())
        .groupBy(F.col("full_tbl_schema_name").alias("tbl_name"), *also)
        .agg(
            F.min("data_non_exists_time").alias("reg_schedule"),
            F.max(F.col("data_non_exists_time").isNull()).alias("reg_has_null"),
        )
    )


def with_registry(checks: DataFrame, registry: DataFrame | None, also: tuple[str, ...] = ()) -> DataFrame:
    """Monitored checks with a resolved ``schedule``.

    With a registry: inner join on ``tbl_name = full_tbl_schema_name`` exactly;
    the registry's schedule wins, the row's is the fallback when the
    registry's is NULL.  Columns named in ``also`` must be equal too, as when the
    registry has several versions.  Without one, every named table is monitored with its
    own row-level schedule.  Catalyst picks the join strategy from the size of
    the (deduplicated) registry: a broadcast while it is under
    ``spark.sql.autoBroadcastJoinThreshold``, a shuffle join beyond it.
    """
    if registry is None:
        return checks.filter(F.col("tbl_name").isNotNull()).withColumn(
            "schedule", F.col("data_non_exists_time")
        )
    return (
        checks.join(registry_index(registry, also), ["tbl_name", *also])
        .withColumn(
            "schedule",
            F.least(
                F.col("reg_schedule"),
                F.when(F.col("reg_has_null"), F.col("data_non_exists_time")),
            ),
        )
        .drop("reg_schedule", "reg_has_null")
    )


# Ordering struct whose minimum is the latest failing check: greatest
# check_date first, then smallest status, schedule and note (NULLs last,
# byte order).  The time enters negated, as microseconds since 1970 put
# together from its parts: timestampdiff would go by the session's time zone.  The
# schedule is added once it is resolved against the registry.
PARTIAL_KEY_SQL = """named_struct(
    'neg_time', -((unix_date(to_date(check_date)) * 24L + hour(check_date)) * 3600000000L
                  + minute(check_date) * 60000000L + CAST(extract(SECOND FROM check_date) * 1000000 AS BIGINT)),
    'status_null', status IS NULL, 'status', status,
    'note_null', note IS NULL, 'note', note,
    'check_date', check_date)"""
LATEST_KEY_SQL = """named_struct(
    'neg_time', part.neg_time, 'status_null', part.status_null, 'status', part.status,
    'schedule_null', schedule IS NULL, 'schedule', schedule,
    'note_null', part.note_null, 'note', part.note, 'check_date', part.check_date)"""
FAILING_SQL = "(status IS NOT NULL AND status <> 'HAS_DATA')"


def registered(df: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose tbl_name is registered exactly (all named rows when there is no registry).

    Meant for rows already reduced per table (and day), so the join never sees
    a hot table's raw rows.  It is an inner join on names listed once, since
    Spark moves a semi-join below the aggregate that reduced the rows.
    """
    if registry is None:
        return df.filter(F.col("tbl_name").isNotNull())
    return df.join(registered_names(registry), "tbl_name")


def registered_names(registry: DataFrame) -> DataFrame:
    """Each registered name once (tbl_name), to be held in memory by the tasks of a join so that the other side needs no sort."""
    names = registry.filter(F.col("full_tbl_schema_name").isNotNull()).select(F.col("full_tbl_schema_name").alias("tbl_name"))
    return names.distinct().hint("shuffle_hash")


#: Rows that a task sorts or holds at once, when rows are dealt out by table.
ROWS_PER_TASK = 250_000


def task_count(rows: DataFrame) -> int:
    """Over how many tasks to deal out work on ``rows``, so that a task's share stays the same however many there are."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def table_days(rows: DataFrame, registry: DataFrame | None, tasks: int | None = None) -> DataFrame:
    """One row per monitored (check_day, tbl_name) with the day's check counts and latest failure.

    Columns: check_day, tbl_name, checks, failing_checks, last_check (latest
    check of any status), latest (struct or NULL when nothing failed).
    Everything downstream of the daily check reads this.

    Rows that share (day, table, row schedule) resolve to the same schedule,
    so the log is first combined per such group (map-side, before any
    shuffle) and only those few rows per table and day meet the registry.
    However hot a table and however large the registry, no task receives a
    table's raw rows.  Over a long history, give the number of ``tasks``
    (``task_count``): names and days compress so well that tasks made up by
    compressed size would each sort many times as much.
    """
    groups = schedule_groups(rows)
    return per_table_day(with_registry(groups.repartition(tasks, "tbl_name") if tasks else groups, registry))


def schedule_groups(rows: DataFrame) -> DataFrame:
    """Checks combined per (check_day, tbl_name, row schedule), not yet held against a registry."""
    return rows.groupBy("check_day", "tbl_name", "data_non_exists_time").agg(
        F.expr("count(1)").alias("checks"),
        F.expr("max(check_date)").alias("last_check"),
        F.expr(f"count_if({FAILING_SQL})").alias("failing_checks"),
        F.expr(f"min(CASE WHEN {FAILING_SQL} THEN {PARTIAL_KEY_SQL} END)").alias("part"),
    )


def per_table_day(groups: DataFrame) -> DataFrame:
    """``schedule_groups`` with a resolved ``schedule``, combined per (check_day, tbl_name)."""
    return groups.groupBy("check_day", "tbl_name").agg(
        F.expr("sum(checks)").alias("checks"),
        F.expr("max(last_check)").alias("last_check"),
        F.expr("sum(failing_checks)").alias("failing_checks"),
        F.expr(f"min(CASE WHEN part IS NOT NULL THEN {LATEST_KEY_SQL} END)").alias("latest"),
    )


LATEST_FAILURE = "latest_failure"
LATEST_CHECK = "latest_check"


def _counts_sql(policy: str) -> str:
    """Does the latest failure of a (day, table) count?"""
    if policy not in (LATEST_FAILURE, LATEST_CHECK):
        raise ValueError(f"unknown policy {policy!r}")
    return "latest IS NOT NULL" + (" AND latest.check_date = last_check" if policy == LATEST_CHECK else "")


def judged_days(days: DataFrame, policy: str = LATEST_FAILURE, lag_days: int = 1) -> DataFrame:
    """Every (check_day, tbl_name) with its counts, the status of its latest failure if any, and whether that is excused."""
    rows = days.selectExpr(
        "check_day", "tbl_name", "checks", "failing_checks",
        f"CASE WHEN {_counts_sql(policy)} THEN latest.status END AS status",
        "latest.schedule AS schedule",
        f"{data_date_sql('latest.check_date', lag_days)} AS data_date",
    )
    return with_cron_match(rows, "schedule", "data_date", "excused")


def latest_failures(days: DataFrame, policy: str = LATEST_FAILURE) -> DataFrame:
    """Candidate findings: per (check_day, tbl_name) the latest failing check, any failing status.

    ``policy="latest_check"`` keeps a table only when its latest check of the
    day failed (a later pass clears it; a failure tied with the latest check
    still counts).
    """
    return days.filter(_counts_sql(policy)).selectExpr(
        "check_day", "tbl_name", "latest.status", "latest.check_date", "latest.note", "latest.schedule"
    )


RESULT_SQL = f"CASE WHEN {{m}} THEN '{S.MATCH}' ELSE '{S.UNMATCH}' END"


def with_schedule_result(df: DataFrame, schedule: str, at: str, out: str = "schedule_result") -> DataFrame:
    """Add MATCH/UNMATCH for column ``schedule`` matched at ``at`` (SQL); NULLs give UNMATCH."""
    return with_cron_match(df, schedule, at, out, RESULT_SQL)


def schedule_audit(candidates: DataFrame, lag_days: int = 1) -> DataFrame:
    """Findings labelled MATCH (gap expected) or UNMATCH, with the data date they refer to.

    Only statuses exactly ``NO_DATA`` and ``ERROR_DATA`` are findings; others
    are dropped after ranking, so an unknown latest status hides earlier ones.
    """
    statuses = ", ".join(f"'{s}'" for s in S.FINDING_STATUSES)
    findings = candidates.filter(f"status IN ({statuses})").selectExpr(
        "check_day",
        "tbl_name",
        "status",
        "check_date",
        "note",
        "schedule AS data_non_exists_time",
        f"{data_date_sql('check_date', lag_days)} AS data_date",
    )
    return with_cron_match(findings, "data_non_exists_time", "data_date", "schedule_result", RESULT_SQL)


def unexcused(audit: DataFrame) -> DataFrame:
    return audit.filter(F.col("schedule_result") == F.lit(S.UNMATCH))


def findings_for(
    checks: DataFrame, registry: DataFrame | None, lag_days: int = 1, policy: str = LATEST_FAILURE
) -> DataFrame:
    """Schedule-audited findings of every (day, table) in ``checks`` (already limited to its days)."""
    return schedule_audit(latest_failures(table_days(checks, registry), policy), lag_days)
