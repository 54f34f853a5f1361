"""Jobs over the whole history of the log: backfills, findings history and what it tells.

Days are every calendar day from the earliest to the latest check, and each
day is evaluated exactly as a single-day run would evaluate it, so a backfill
equals the union of daily runs whatever the partitioning or row order.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch import schemas as S
from gapwatch.functions.cron import cron_match, with_cron_match
from gapwatch.functions.times import data_date_sql, day_start, micros_since_epoch
from gapwatch.operators import alerts as A
from gapwatch.operators import checks as C
from gapwatch.operators import verdicts as V
from gapwatch.plans.core import evaluate
from gapwatch.plans.daily import html_alerts_from_spine
from gapwatch.plans.sql_parts import (
    FINDINGS_SQL,
    JOINED_SQL,
    LATEST_FAILURES_SQL,
    SPAN_SQL,
    VERDICTS_SQL,
    html_alerts_sql,
    joined_sql,
    text_alerts_sql,
    verdicts_sql,
)
from gapwatch.functions.cron import cron_match_sql
from gapwatch.sources import sinks
from gapwatch.sources.files import read_verdict_json
from gapwatch.sources.tables import read_check_log, read_optional, read_registry
from gapwatch.workspace import run_folder

FINDING_COLUMNS = [
    "check_day",
    "tbl_name",
    "status",
    "check_date",
    "data_non_exists_time",
    "data_date",
    "schedule_result",
]

log = logging.getLogger(__name__)


def _empty() -> F.Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def _inputs(spark: SparkSession, folder: str):
    """The log, and the registry if there is one; without it every logged table is monitored."""
    return read_check_log(spark, folder), read_optional(spark, folder, "monitored_tables")


def _history(spark: SparkSession, folder: str, **kw):
    checks, registry = _inputs(spark, folder)
    return evaluate(spark, checks, registry, **kw)


def _excused(schedule: str, at: str) -> F.Column:
    """Does column ``schedule`` excuse the moment given by the SQL expression ``at``?"""
    return cron_match(schedule, at)


# --- backfills --------------------------------------------------------------


def backfill_verdicts(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Verdicts for every day of a range in one job, stored by day with the findings beside them.

    The range defaults to the whole span of the log.  Both sinks overwrite
    only the days of the range.  The per-(day, table) aggregate is persisted
    so the two writes share one pass over the log.
    """
    out = out or run_folder(spark, "backfill_verdicts")
    if start is None:
        ev = _history(spark, folder)
    else:
        checks, registry = _inputs(spark, folder)
        ev = evaluate(spark, checks, registry, start, end or start)
    ev.table_days.persist()
    try:
        sinks.write_findings(ev.findings.select(*FINDING_COLUMNS, "note"), ev.spine, os.path.join(out, "findings"))
        sinks.write_verdicts(ev.verdicts, os.path.join(out, "verdicts"))
    finally:
        ev.table_days.unpersist()
    stored = read_verdict_json(spark, os.path.join(out, "verdicts"))
    return stored.join(ev.spine, "check_day", "left_semi").select(*V.VERDICT_COLUMNS)


def findings_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every day's findings with their schedule outcome, written as a table partitioned by day."""
    out = out or os.path.join(run_folder(spark, "findings_history"), "findings")
    ev = _history(spark, folder)
    sinks.write_findings(ev.findings.select(*FINDING_COLUMNS), ev.spine, out)
    return sinks.read_findings(spark, out).join(ev.spine, "check_day", "left_semi").select(*FINDING_COLUMNS)


def backfill_text_alerts(
    spark: SparkSession,
    folder: str,
    outbox: str | None = None,
    sender: str = S.DEFAULT_SENDER,
    recipient: str = S.DEFAULT_RECIPIENT,
) -> DataFrame:
    """Plain-text alerts for every day of the log, as the outbox a rerun over history leaves.

    Days that no longer alert get a CLEARED row that withdraws an earlier message.
    """
    outbox = outbox or os.path.join(run_folder(spark, "backfill_text_alerts"), "outbox")
    ev = _history(spark, folder)
    rows = sinks.outbox_rows(A.text_alerts(ev.verdicts), ev.spine, S.TEXT_CONTENT_TYPE, sender=sender, recipient=recipient)
    sinks.write_outbox(rows, outbox)
    stored = sinks.pending_messages(sinks.read_written(spark, outbox, sinks.OUTBOX_SCHEMA))
    return stored.join(ev.spine, "check_day", "left_semi").select("check_day", "subject", "body")


def weekend_gated_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled text alerts without "no checks ran" alerts on Saturdays and Sundays."""
    ev = _history(spark, folder)
    alerts = A.text_alerts(ev.verdicts, keep_reason=True)
    return A.weekend_gate(alerts).select("check_day", "subject", "body")


def backfill_html_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """HTML alerts for every day of the log, each built from that day's stored verdict."""
    out = out or run_folder(spark, "backfill_html_alerts")
    verdict_path = os.path.join(out, "verdicts")
    ev = _history(spark, folder)
    sinks.write_verdicts(ev.verdicts, verdict_path)
    return html_alerts_from_spine(spark, verdict_path, os.path.join(out, "outbox"), ev.spine)


def optional_registry_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for every day when no registry is supplied: every named table is monitored."""
    ev = evaluate(spark, read_check_log(spark, folder), None)
    return ev.verdicts.select("check_day", "status", "reason", "no_data_tables", "error_data_tables")


# --- presence and coverage --------------------------------------------------


def check_presence_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: raw checks, checks of registered tables, tables checked, and "any check since midnight"."""
    checks, registry = _inputs(spark, folder)
    per_table = C.all_days(checks).groupBy("check_day", "tbl_name").agg(F.count(F.lit(1)).alias("n"))
    if registry is None:
        per_table = per_table.withColumn("listed", F.col("tbl_name").isNotNull())
    else:
        per_table = per_table.join(C.registered_names(registry).withColumn("listed", F.lit(True)), "tbl_name", "left")
    per_day = per_table.groupBy("check_day").agg(
        F.sum("n").alias("raw_checks"),
        F.sum(F.when(F.col("listed"), F.col("n"))).alias("registered_checks"),
        F.count_if("listed").alias("tables_checked"),
    )
    later = Window.orderBy("check_day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        V.log_day_spine(checks)
        .join(per_day, "check_day", "left")
        .select(
            "check_day",
            F.coalesce("raw_checks", F.lit(0)).cast("bigint").alias("raw_checks"),
            F.coalesce("registered_checks", F.lit(0)).cast("bigint").alias("registered_checks"),
            F.coalesce("tables_checked", F.lit(0)).cast("bigint").alias("tables_checked"),
            (F.max(F.coalesce("raw_checks", F.lit(0))).over(later) > 0).alias("any_since"),
        )
    )


def unchecked_registered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Registered tables with no check on a day when other registered tables were checked.

    Each registry name is expanded over the log's span (two bounds read
    once), kept on days that had checks (a semi-join against the per-day
    list) and removed where it was checked (an anti-join on day and name).
    """
    checks, registry = _inputs(spark, folder)
    if registry is None:  # every logged table is monitored, and none of them is unchecked
        return spark.createDataFrame([], "check_day date, full_tbl_schema_name string")
    checked = C.registered(C.all_days(checks).select("check_day", "tbl_name").distinct(), registry)
    active = checked.select("check_day").distinct()
    bounds = checks.agg(F.to_date(F.min("check_date")).alias("lo"), F.to_date(F.max("check_date")).alias("hi")).first()
    names = registry.filter(F.col("full_tbl_schema_name").isNotNull()).select("full_tbl_schema_name").distinct()
    if bounds["lo"] is None:
        return names.select(F.lit(None).cast("date").alias("check_day"), "full_tbl_schema_name").limit(0)
    span = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 1 DAY"))
    grid = names.select(F.explode(span).alias("check_day"), "full_tbl_schema_name")
    grid = grid.join(F.broadcast(active), "check_day", "left_semi")
    return grid.join(
        checked,
        (grid["check_day"] == checked["check_day"]) & (grid["full_tbl_schema_name"] == checked["tbl_name"]),
        "left_anti",
    )


def partial_check_days(spark: SparkSession, folder: str, min_share: float = 0.5) -> DataFrame:
    """Days on which the checker covered only part of the registry, a run the verdict cannot see.

    Per day of the span: registered tables checked, the median of that count
    over the days that had checks, and their ratio; ``partial`` when the ratio
    is below ``min_share`` (days with no check at all are already NO_CHECKS).
    """
    checks, registry = _inputs(spark, folder)
    checked = C.registered(C.all_days(checks).select("check_day", "tbl_name").distinct(), registry)
    per_day = checked.groupBy("check_day").agg(F.count(F.lit(1)).alias("tables_checked"))
    median = per_day.agg(F.median("tables_checked")).first()[0]
    usual = F.lit(float(median) if median is not None else None).cast("double")
    return (
        V.log_day_spine(checks)
        .join(per_day, "check_day", "left")
        .select(
            "check_day",
            F.coalesce("tables_checked", F.lit(0)).cast("bigint").alias("tables_checked"),
            usual.alias("usual_tables"),
            (F.coalesce("tables_checked", F.lit(0)) / usual).alias("share"),
        )
        .withColumn("partial", (F.col("tables_checked") > 0) & (F.col("share") < F.lit(min_share)))
    )


# --- recovery, ties and hidden failures -------------------------------------


def latest_check_if_failing(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, tables whose latest check of the day (any status) failed; tied latest checks all count."""
    checks, registry = _inputs(spark, folder)
    rows = _latest_check_if_failing(C.all_days(checks), registry)
    return rows.select("check_day", "tbl_name", "status", "check_date", "schedule_result")


def _latest_check_if_failing(rows: DataFrame, registry: DataFrame | None, lag_days: int = 1) -> DataFrame:
    # The last instant per (day, table) is a combinable aggregate; failing
    # rows are reduced per (day, table, instant, status, row schedule) and
    # matched to it on (day, table, instant), a key even a table checked
    # every few minutes spreads evenly.  Only these reduced rows meet the
    # registry, which resolves the schedule.
    last = rows.groupBy("check_day", "tbl_name").agg(F.max("check_date").alias("check_date"))
    failing = (
        rows.filter(C.is_failing())
        .select("check_day", "tbl_name", "check_date", "status", "data_non_exists_time")
        .distinct()
        .join(last, ["check_day", "tbl_name", "check_date"], "left_semi")
    )
    at_last = (
        C.with_registry(failing, registry)
        .groupBy("check_day", "tbl_name", "check_date", "status")
        .agg(F.min("schedule").alias("schedule"))
    )
    statuses = ", ".join(f"'{s}'" for s in S.FINDING_STATUSES)
    result = f"CASE WHEN status IN ({statuses}) THEN {C.RESULT_SQL} END"
    labelled = with_cron_match(at_last, "schedule", data_date_sql("check_date", lag_days), "schedule_result", result)
    return labelled.select("check_day", "tbl_name", "status", "check_date", "schedule_result", "schedule")


def policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, alerted tables under the default rule versus the latest-check rule.

    Default: latest failure, schedule at the data date (one-day lag).
    Latest-check: the latest check if it failed, any failing status, schedule
    at the check time itself.
    """
    checks, registry = _inputs(spark, folder)
    ev = evaluate(spark, checks, registry)
    code = ev.verdicts.select(
        "check_day",
        F.when(F.col("reason") == S.NO_CHECKS, _empty())
        .otherwise(F.sort_array(F.array_union("no_data_tables", "error_data_tables")))
        .alias("code_tables"),
    )
    spec_rows = _latest_check_if_failing(C.all_days(checks), registry)
    spec = (
        spec_rows.filter(~_excused("schedule", "check_date"))
        .groupBy("check_day")
        .agg(F.sort_array(F.collect_set("tbl_name")).alias("spec_tables"))
    )
    return (
        code.join(spec, "check_day", "left")
        .withColumn("spec_tables", F.coalesce("spec_tables", _empty()))
        .select(
            "check_day",
            "code_tables",
            "spec_tables",
            F.sort_array(F.array_except("code_tables", "spec_tables")).alias("only_code"),
            F.sort_array(F.array_except("spec_tables", "code_tables")).alias("only_spec"),
        )
    )


def _nearest(rows: DataFrame, moments: DataFrame, after: bool) -> DataFrame:
    """The check nearest to each (day, table)'s ``moment``, after or before it, as struct ``nearest``.

    At equal times the smallest status wins.  Only the moment's own hour needs
    exact times: every other hour is reduced to its nearest check before it
    meets the moment, so a table checked around the clock is never one key.
    """
    table_day = ["check_day", "tbl_name"]
    time = micros_since_epoch("check_date")
    order = F.struct((time if after else -time).alias("distance"), "status", "check_date")
    rows = rows.withColumn("hour", F.hour("check_date"))
    moments = moments.withColumn("its_hour", F.hour("moment"))
    hours = rows.groupBy(*table_day, "hour").agg(F.min(order).alias("nearest")).join(moments, table_day)
    same_hour = rows.join(moments.withColumnRenamed("its_hour", "hour"), [*table_day, "hour"])
    if after:
        hours, same_hour = hours.filter("hour > its_hour"), same_hour.filter("check_date > moment")
    else:
        hours, same_hour = hours.filter("hour < its_hour"), same_hour.filter("check_date < moment")
    found = hours.select(*table_day, "nearest").union(same_hour.select(*table_day, order.alias("nearest")))
    return found.groupBy(*table_day).agg(F.min("nearest").alias("nearest"))


def recovered_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Alerted findings although the table passed a later check the same day."""
    checks, registry = _inputs(spark, folder)
    ev = evaluate(spark, checks, registry)
    open_ = C.unexcused(ev.findings).select("check_day", "tbl_name", "status", F.col("check_date").alias("failed_at"))
    # Findings are registered already, so only registered passes meet one.
    passes = C.all_days(checks).filter(F.col("status") == S.HAS_DATA)
    first = _nearest(passes, open_.select("check_day", "tbl_name", F.col("failed_at").alias("moment")), after=True)
    first = first.select("check_day", "tbl_name", F.col("nearest.check_date").alias("recovered_at"))
    minutes = F.floor(F.timestamp_diff("SECOND", F.col("check_date"), F.col("recovered_at")) / 60)
    return open_.withColumnRenamed("failed_at", "check_date").join(first, ["check_day", "tbl_name"]).select(
        "check_day", "tbl_name", "status", "check_date", "recovered_at", minutes.cast("bigint").alias("minutes_to_recover")
    )


def hidden_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Days where an unknown status as the latest failure hid an earlier real failure of the table."""
    checks, registry = _inputs(spark, folder)
    ev = evaluate(spark, checks, registry)
    hiding = ev.candidates.filter(~F.col("status").isin(*S.FINDING_STATUSES)).select(
        "check_day", "tbl_name", F.col("status").alias("hiding_status"), F.col("check_date").alias("hid_at")
    )
    # Candidates are registered already, so only registered failures meet one.
    real = C.all_days(checks).filter(F.col("status").isin(*S.FINDING_STATUSES))
    hidden = _nearest(real, hiding.select("check_day", "tbl_name", F.col("hid_at").alias("moment")), after=False)
    return hiding.join(hidden, ["check_day", "tbl_name"]).select(
        "check_day",
        "tbl_name",
        "hiding_status",
        F.col("nearest.status").alias("hidden_status"),
        F.col("nearest.check_date").alias("hidden_check_date"),
    )


def time_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose latest failing instant of a day is held by two or more distinct checks."""
    checks, registry = _inputs(spark, folder)
    failing = C.all_days(checks).filter(C.is_failing())
    last = C.registered(failing.groupBy("check_day", "tbl_name").agg(F.max("check_date").alias("check_date")), registry)
    tied = failing.join(last, ["check_day", "tbl_name", "check_date"], "left_semi")
    return (
        tied.groupBy("check_day", "tbl_name", "check_date")
        .agg(
            F.sort_array(F.collect_set("status")).alias("statuses"),
            F.countDistinct("check_id").alias("tied_rows"),
        )
        .filter(F.col("tied_rows") >= 2)
    )


def lag_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Findings whose excuse depends on matching at the data date versus the check time."""
    f = _history(spark, folder).findings.select("check_day", "tbl_name", "data_non_exists_time", "data_date", "check_date")
    f = with_cron_match(f, "data_non_exists_time", "data_date", "excused_with_lag")
    f = with_cron_match(f, "data_non_exists_time", "check_date", "excused_without_lag")
    return f.select("check_day", "tbl_name", "data_non_exists_time", "excused_with_lag", "excused_without_lag").filter(
        F.col("excused_with_lag") != F.col("excused_without_lag")
    )


# --- per-table and per-schedule history ---------------------------------------


def consecutive_alert_streaks(spark: SparkSession, folder: str, min_days: int = 3) -> DataFrame:
    """Runs of consecutive days on which a table alerted, ``min_days`` or longer."""
    return alert_streaks(C.unexcused(_history(spark, folder).findings), min_days)


def alert_streaks(f: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of consecutive days in unexcused findings.

    A table has at most one finding per day, so each window partition holds
    at most one row per day of the span, however hot the table.
    """
    by_table = Window.partitionBy("tbl_name").orderBy("check_day")
    island = F.date_sub("check_day", F.row_number().over(by_table).cast("int"))
    return (
        f.withColumn("island", island)
        .groupBy("tbl_name", "island")
        .agg(
            F.min("check_day").alias("first_day"),
            F.max("check_day").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
        .filter(F.col("days") >= min_days)
        .select("tbl_name", "first_day", "last_day", "days", "statuses")
    )


def excused_share_by_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """How much each schedule string excuses in practice."""
    f = _history(spark, folder).findings
    return (
        f.groupBy(F.col("data_non_exists_time").alias("schedule"))
        .agg(F.count(F.lit(1)).alias("findings"), F.count_if(F.col("schedule_result") == S.MATCH).alias("excused"))
        .withColumn("excused_share", F.col("excused") / F.col("findings"))
    )


def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why tables alert: the notes of unexcused failures, grouped by wording.

    The reason is a note's first line with every number masked as ``#``, so
    notes that differ only in counts or dates fall together.
    """
    reason = F.regexp_replace(F.substring_index("note", "\n", 1), "[0-9]+", "#")
    alerted = C.unexcused(_history(spark, folder).findings)
    return alerted.groupBy("status", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("tbl_name").alias("tables"),
        F.min("check_day").alias("first_day"),
        F.max("check_day").alias("last_day"),
    )


def table_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitored table over the whole log: days checked, failing, excused and alerted."""
    failing = F.col("status").isin(*S.FINDING_STATUSES)
    excused = F.coalesce("excused", F.lit(False))
    days = C.judged_days(_history(spark, folder).table_days).groupBy("tbl_name").agg(
        F.count(F.lit(1)).alias("days_checked"),
        F.count_if(failing).alias("days_failing"),
        F.count_if(failing & excused).alias("days_excused"),
        F.count_if(failing & ~excused).alias("days_alerted"),
    )
    return days.withColumn("alert_rate", F.col("days_alerted") / F.col("days_checked"))


def _weekday_profile(ev) -> DataFrame:
    days = ev.table_days.select("check_day", "tbl_name")
    nd = ev.findings.filter(F.col("status") == S.NO_DATA).select("check_day", "tbl_name", F.lit(True).alias("nd"))
    weekday = (F.dayofweek(F.date_sub("check_day", 1)) % 7).cast("int")
    return (
        days.join(nd, ["check_day", "tbl_name"], "left")
        .groupBy("tbl_name", weekday.alias("data_weekday"))
        .agg(F.count(F.lit(1)).alias("days_checked"), F.count("nd").alias("days_no_data"))
    )


def weekday_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and data weekday (Saturday=0): days checked and days with missing data."""
    return _weekday_profile(_history(spark, folder))


def suggest_gap_schedule(
    spark: SparkSession, folder: str, min_days: int = 4, min_share: float = 0.8
) -> DataFrame:
    """Propose a weekday expected-gap schedule per table from history and compare it with the registry's.

    A data weekday is a gap day when the table was checked on at least
    ``min_days`` such days and data was missing on at least ``min_share`` of them.
    """
    checks, registry = _inputs(spark, folder)
    profile = _weekday_profile(evaluate(spark, checks, registry))
    if registry is None:
        registry = spark.createDataFrame([], S.REGISTRY_SCHEMA)
    gap = (F.col("days_checked") >= min_days) & (F.col("days_no_data") >= F.lit(min_share) * F.col("days_checked"))
    days = F.array_sort(F.collect_list(F.when(gap, F.col("data_weekday"))))
    suggested = profile.groupBy("tbl_name").agg(days.alias("gap_days")).select(
        "tbl_name",
        F.when(F.size("gap_days") > 0, F.concat(F.lit("* * * * "), F.array_join("gap_days", ","))).alias("suggested"),
    )
    current = registry.groupBy(F.col("full_tbl_schema_name").alias("tbl_name")).agg(
        F.min("data_non_exists_time").alias("current")
    )
    return (
        suggested.join(current, "tbl_name", "left")
        .filter(~F.col("suggested").eqNullSafe(F.col("current")))
        .select("tbl_name", "suggested", "current")
    )


def failures_by_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Daily roll-up of findings by warehouse schema (the name's part before the first dot)."""
    return schema_counts(_history(spark, folder).findings)


def schema_counts(f: DataFrame) -> DataFrame:
    """Per day and schema: alerts by status, and excused findings."""
    schema = F.substring_index("tbl_name", ".", 1)
    unmatched = F.col("schedule_result") == S.UNMATCH
    return f.groupBy("check_day", schema.alias("schema")).agg(
        F.count_if(unmatched & (F.col("status") == S.NO_DATA)).alias("no_data_alerts"),
        F.count_if(unmatched & (F.col("status") == S.ERROR_DATA)).alias("error_data_alerts"),
        F.count_if(F.col("schedule_result") == S.MATCH).alias("excused"),
    )


def verdict_drift_from_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose verdict changes once checks that landed after the day ended are counted."""
    checks, registry = _inputs(spark, folder)
    spine = V.log_day_spine(checks)
    on_time_rows = checks.filter(F.col("loaded_at") < day_start(F.date_add(F.to_date("check_date"), 1)))
    final = evaluate(spark, checks, registry, spine=spine).verdicts
    on_time = evaluate(spark, on_time_rows, registry, spine=spine).verdicts

    def names(v: DataFrame) -> F.Column:
        return F.when(F.col(f"{v}.reason") == S.NO_CHECKS, _empty()).otherwise(
            F.array_union(F.col(f"{v}.no_data_tables"), F.col(f"{v}.error_data_tables"))
        )

    j = final.alias("f").join(on_time.alias("o"), "check_day")
    changed = (
        (F.col("f.status") != F.col("o.status"))
        | (F.col("f.reason") != F.col("o.reason"))
        | (F.col("f.no_data_tables") != F.col("o.no_data_tables"))
        | (F.col("f.error_data_tables") != F.col("o.error_data_tables"))
    )
    return j.filter(changed).select(
        "check_day",
        F.col("o.status").alias("on_time_status"),
        F.col("f.status").alias("final_status"),
        F.col("o.reason").alias("on_time_reason"),
        F.col("f.reason").alias("final_reason"),
        F.sort_array(F.array_except(names("f"), names("o"))).alias("added_tables"),
        F.sort_array(F.array_except(names("o"), names("f"))).alias("dropped_tables"),
    )


def spec_verdict(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """The latest-check procedure for one day, as an exists-query and an anti-join.

    1. Any check at all since the day began (no join, no upper bound)?
    2. Registered rows since then that failed and are the latest check of
       their table in the whole log (ties all count; registry schedule only).
    3. Excused when that schedule matches the check time itself (no lag).

    A check later than one since the day began is itself since then, so no
    earlier day is read.  Without a registry every logged table is monitored
    with its own schedule.
    """
    from gapwatch.plans.daily import RUN_DAY

    day = as_of or RUN_DAY
    checks, registry = _inputs(spark, folder)
    since = C.since_day(checks, day)
    present = since.agg(F.count(F.lit(1)).alias("n")).select(F.lit(day).alias("check_day"), "n")
    last = since.groupBy("tbl_name").agg(F.max("check_date").alias("check_date"))
    latest = since.filter(C.is_failing()).join(last, ["tbl_name", "check_date"], "left_semi")
    if registry is None:
        joined = latest.filter(F.col("tbl_name").isNotNull()).withColumn("reg_schedule", F.col("data_non_exists_time"))
    else:
        reg = registry.select(F.col("full_tbl_schema_name").alias("tbl_name"), F.col("data_non_exists_time").alias("reg_schedule"))
        joined = latest.join(reg, "tbl_name")
    open_ = joined.filter(~_excused("reg_schedule", "check_date"))
    names = open_.agg(F.sort_array(F.collect_set("tbl_name")).alias("names")).select(
        F.lit(day).alias("check_day"), "names"
    )
    any_check = F.coalesce(F.col("n"), F.lit(0)) > 0
    alert = F.size(F.coalesce("names", _empty())) > 0
    return (
        V.day_spine(spark, day)
        .join(present, "check_day", "left")
        .join(names, "check_day", "left")
        .select(
            "check_day",
            F.when(~any_check, F.lit(S.NO_CHECKS)).when(alert, F.lit(S.ALERT)).otherwise(F.lit(S.OK)).alias("outcome"),
            F.when(any_check & alert, F.col("names")).otherwise(_empty()).alias("unexcused_tables"),
        )
    )


def spec_alert(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | None = None,
    outbox: str | None = None,
    sender: str = S.DEFAULT_SENDER,
    recipient: str = S.DEFAULT_RECIPIENT,
) -> DataFrame:
    """The mail of the latest-check procedure: the day's missing tables in one list, or that nothing was checked.

    When nothing is missing there is no mail; the day is reported as complete
    in the job's own log, and an earlier message of the day is withdrawn.
    """
    from gapwatch.plans.daily import RUN_DAY

    day = as_of or RUN_DAY
    outbox = outbox or os.path.join(run_folder(spark, "spec_alert"), "outbox")
    outcome = spec_verdict(spark, folder, day).first()  # one row, with a day's list of names
    if outcome.outcome == S.OK:
        log.info(S.LIST_COMPLETE.format(day=day))
        messages = []
    elif outcome.outcome == S.NO_CHECKS:
        messages = [(day, S.LIST_SUBJECT_NO_CHECKS.format(day=day), S.LIST_BODY_NO_CHECKS.format(day=day))]
    else:
        messages = [(day, S.LIST_SUBJECT.format(day=day), "\n".join(outcome.unexcused_tables))]
    message = spark.createDataFrame(messages, "check_day date, subject string, body string")
    rows = sinks.outbox_rows(message, V.day_spine(spark, day), S.TEXT_CONTENT_TYPE, sender=sender, recipient=recipient)
    sinks.write_outbox(rows, outbox)
    written = sinks.pending_messages(sinks.read_written(spark, outbox, sinks.OUTBOX_SCHEMA))
    return written.filter(F.col("check_day") == F.lit(day)).select("check_day", "subject", "body")


# --- reference SQL (DuckDB), an independent statement of the same results ---

BACKFILL_VERDICTS_SQL = VERDICTS_SQL

FINDINGS_HISTORY_SQL = FINDINGS_SQL

FAILURE_REASONS_SQL = f"""
SELECT f.status, regexp_replace(split_part(l.note, chr(10), 1), '[0-9]+', '#', 'g') AS reason, count(*) AS alerts,
       count(DISTINCT tbl_name) AS tables, min(check_day) AS first_day, max(check_day) AS last_day
FROM ({FINDINGS_SQL}) f JOIN ({LATEST_FAILURES_SQL}) l USING (check_day, tbl_name)
WHERE f.schedule_result = 'UNMATCH' GROUP BY ALL
"""

CHECK_PRESENCE_BY_DAY_SQL = f"""
WITH d AS ({SPAN_SQL}),
raw AS (SELECT CAST(check_date AS DATE) AS check_day, count(*) AS n FROM check_log GROUP BY 1),
reg AS (SELECT CAST(c.check_date AS DATE) AS check_day, count(*) AS n, count(DISTINCT c.tbl_name) AS t
        FROM check_log c WHERE c.tbl_name IN (SELECT full_tbl_schema_name FROM monitored_tables) GROUP BY 1)
SELECT d.check_day, coalesce(raw.n, 0) AS raw_checks, coalesce(reg.n, 0) AS registered_checks,
       coalesce(reg.t, 0) AS tables_checked,
       EXISTS (SELECT 1 FROM check_log c WHERE c.check_date >= CAST(d.check_day AS TIMESTAMP)) AS any_since
FROM d LEFT JOIN raw USING (check_day) LEFT JOIN reg USING (check_day)
"""

UNCHECKED_REGISTERED_TABLES_SQL = f"""
WITH days AS (SELECT DISTINCT check_day FROM ({JOINED_SQL}) j),
names AS (SELECT DISTINCT full_tbl_schema_name FROM monitored_tables WHERE full_tbl_schema_name IS NOT NULL)
SELECT d.check_day, n.full_tbl_schema_name FROM days d, names n
WHERE NOT EXISTS (SELECT 1 FROM check_log c WHERE c.tbl_name = n.full_tbl_schema_name
                  AND CAST(c.check_date AS DATE) = d.check_day)
"""

_LATEST_CHECK_ROWS_SQL = f"""
WITH j AS ({JOINED_SQL}),
s AS (SELECT DISTINCT check_day, tbl_name, status, check_date FROM j x
      WHERE status IS NOT NULL AND status <> 'HAS_DATA'
        AND NOT EXISTS (SELECT 1 FROM j y WHERE y.check_day = x.check_day AND y.tbl_name = x.tbl_name
                        AND y.check_date > x.check_date)),
m AS (SELECT check_day, tbl_name, status, check_date, min(schedule) AS schedule FROM j
      GROUP BY ALL)
SELECT s.check_day, s.tbl_name, s.status, s.check_date,
  CASE WHEN s.status IN ('NO_DATA', 'ERROR_DATA') THEN
    CASE WHEN {cron_match_sql('m.schedule', 's.check_date - INTERVAL 1 DAY')} THEN 'MATCH' ELSE 'UNMATCH' END
  END AS schedule_result, m.schedule
FROM s JOIN m USING (check_day, tbl_name, status, check_date)
"""

LATEST_CHECK_IF_FAILING_SQL = f"""
SELECT check_day, tbl_name, status, check_date, schedule_result FROM ({_LATEST_CHECK_ROWS_SQL}) r
"""

RECOVERED_FAILURES_SQL = f"""
WITH f AS ({FINDINGS_SQL}), j AS ({JOINED_SQL})
SELECT f.check_day, f.tbl_name, f.status, f.check_date, min(j.check_date) AS recovered_at,
       CAST(floor((epoch_us(min(j.check_date)) - epoch_us(f.check_date)) / 60000000) AS BIGINT) AS minutes_to_recover
FROM f JOIN j ON j.check_day = f.check_day AND j.tbl_name = f.tbl_name
WHERE f.schedule_result = 'UNMATCH' AND j.status = 'HAS_DATA' AND j.check_date > f.check_date
GROUP BY f.check_day, f.tbl_name, f.status, f.check_date
"""

HIDDEN_FAILURES_SQL = f"""
WITH l AS ({LATEST_FAILURES_SQL}), j AS ({JOINED_SQL}),
h AS (SELECT l.check_day, l.tbl_name, l.status AS hiding_status, j.status AS hidden_status,
             j.check_date AS hidden_check_date,
             row_number() OVER (PARTITION BY l.check_day, l.tbl_name ORDER BY j.check_date DESC, j.status ASC) AS rn
      FROM l JOIN j ON j.check_day = l.check_day AND j.tbl_name = l.tbl_name
      WHERE l.status NOT IN ('NO_DATA', 'ERROR_DATA') AND j.status IN ('NO_DATA', 'ERROR_DATA')
        AND j.check_date < l.check_date)
SELECT check_day, tbl_name, hiding_status, hidden_status, hidden_check_date FROM h WHERE rn = 1
"""

TIME_TIES_SQL = f"""
WITH c AS (SELECT DISTINCT CAST(check_date AS DATE) AS check_day, check_id, tbl_name, status, check_date, note,
                  data_non_exists_time, loaded_at
           FROM check_log
           WHERE check_date IS NOT NULL AND status IS NOT NULL AND status <> 'HAS_DATA'
             AND tbl_name IN (SELECT full_tbl_schema_name FROM monitored_tables)),
m AS (SELECT check_day, tbl_name, max(check_date) AS check_date FROM c GROUP BY ALL)
SELECT check_day, tbl_name, check_date, list_sort(list_distinct(list(status))) AS statuses, count(*) AS tied_rows
FROM c JOIN m USING (check_day, tbl_name, check_date)
GROUP BY ALL HAVING count(*) >= 2
"""

LAG_SENSITIVITY_SQL = f"""
SELECT * FROM (
  SELECT check_day, tbl_name, data_non_exists_time,
         {cron_match_sql('data_non_exists_time', 'data_date')} AS excused_with_lag,
         {cron_match_sql('data_non_exists_time', 'check_date')} AS excused_without_lag
  FROM ({FINDINGS_SQL}) f) x
WHERE excused_with_lag <> excused_without_lag
"""

CONSECUTIVE_ALERT_STREAKS_SQL = f"""
WITH f AS (SELECT * FROM ({FINDINGS_SQL}) x WHERE schedule_result = 'UNMATCH'),
g AS (SELECT *, check_day - CAST(row_number() OVER (PARTITION BY tbl_name ORDER BY check_day) AS INTEGER) AS grp
      FROM f)
SELECT tbl_name, min(check_day) AS first_day, max(check_day) AS last_day, count(*) AS days,
       list_sort(list_distinct(list(status))) AS statuses
FROM g GROUP BY tbl_name, grp HAVING count(*) >= 3
"""

EXCUSED_SHARE_BY_SCHEDULE_SQL = f"""
SELECT data_non_exists_time AS schedule, count(*) AS findings,
       count(*) FILTER (WHERE schedule_result = 'MATCH') AS excused,
       count(*) FILTER (WHERE schedule_result = 'MATCH') / count(*) AS excused_share
FROM ({FINDINGS_SQL}) f GROUP BY 1
"""

TABLE_RELIABILITY_SQL = f"""
WITH c AS (SELECT tbl_name, count(DISTINCT check_day) AS days_checked FROM ({JOINED_SQL}) j GROUP BY 1),
f AS (SELECT tbl_name, count(*) AS days_failing, count(*) FILTER (WHERE schedule_result = 'MATCH') AS days_excused,
             count(*) FILTER (WHERE schedule_result = 'UNMATCH') AS days_alerted
      FROM ({FINDINGS_SQL}) x GROUP BY 1)
SELECT c.tbl_name, days_checked, coalesce(days_failing, 0) AS days_failing, coalesce(days_excused, 0) AS days_excused,
       coalesce(days_alerted, 0) AS days_alerted, coalesce(days_alerted, 0) / days_checked AS alert_rate
FROM c LEFT JOIN f USING (tbl_name)
"""

WEEKDAY_FAILURE_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT check_day, tbl_name FROM ({JOINED_SQL}) j),
n AS (SELECT check_day, tbl_name FROM ({FINDINGS_SQL}) f WHERE status = 'NO_DATA')
SELECT d.tbl_name, CAST((dayofweek(d.check_day - 1) + 1) % 7 AS INTEGER) AS data_weekday,
       count(*) AS days_checked, count(n.tbl_name) AS days_no_data
FROM d LEFT JOIN n USING (check_day, tbl_name) GROUP BY 1, 2
"""

SUGGEST_GAP_SCHEDULE_SQL = f"""
WITH p AS ({WEEKDAY_FAILURE_PROFILE_SQL}),
s AS (SELECT tbl_name,
        CASE WHEN count(*) FILTER (WHERE days_checked >= 4 AND days_no_data >= 0.8 * days_checked) > 0
             THEN '* * * * ' || array_to_string(list_sort(list(data_weekday) FILTER
                  (WHERE days_checked >= 4 AND days_no_data >= 0.8 * days_checked)), ',') END AS suggested
      FROM p GROUP BY 1),
c AS (SELECT full_tbl_schema_name AS tbl_name, min(data_non_exists_time) AS current FROM monitored_tables GROUP BY 1)
SELECT s.tbl_name, s.suggested, c.current FROM s LEFT JOIN c USING (tbl_name)
WHERE s.suggested IS DISTINCT FROM c.current
"""

FAILURES_BY_SCHEMA_SQL = f"""
SELECT check_day, split_part(tbl_name, '.', 1) AS schema,
       count(*) FILTER (WHERE schedule_result = 'UNMATCH' AND status = 'NO_DATA') AS no_data_alerts,
       count(*) FILTER (WHERE schedule_result = 'UNMATCH' AND status = 'ERROR_DATA') AS error_data_alerts,
       count(*) FILTER (WHERE schedule_result = 'MATCH') AS excused
FROM ({FINDINGS_SQL}) f GROUP BY 1, 2
"""

SPEC_VERDICT_SQL = f"""
WITH s AS (SELECT c.tbl_name FROM check_log c JOIN monitored_tables m ON c.tbl_name = m.full_tbl_schema_name
           WHERE c.check_date >= TIMESTAMP '2025-04-14 00:00:00' AND c.status IS NOT NULL AND c.status <> 'HAS_DATA'
             AND NOT EXISTS (SELECT 1 FROM check_log t1 WHERE t1.check_date > c.check_date AND t1.tbl_name = c.tbl_name)
             AND NOT {cron_match_sql('m.data_non_exists_time', 'c.check_date')}),
a AS (SELECT count(*) AS n FROM check_log WHERE check_date >= TIMESTAMP '2025-04-14 00:00:00'),
l AS (SELECT coalesce(list_sort(list_distinct(list(tbl_name))), []::VARCHAR[]) AS names FROM s)
SELECT DATE '2025-04-14' AS check_day,
       CASE WHEN a.n = 0 THEN 'NO_CHECKS' WHEN len(l.names) > 0 THEN 'ALERT' ELSE 'OK' END AS outcome,
       CASE WHEN a.n = 0 THEN []::VARCHAR[] ELSE l.names END AS unexcused_tables
FROM a, l
"""

SPEC_ALERT_SQL = f"""
SELECT check_day,
       CASE WHEN outcome = 'ALERT' THEN '[DWH_ALERT] Thiếu dữ liệu trong ngày ' || strftime(check_day, '%Y-%m-%d')
            ELSE '[DWH_ALERT] Chưa có dữ liệu kiểm tra table trong ngày ' || strftime(check_day, '%Y-%m-%d') END AS subject,
       CASE WHEN outcome = 'ALERT' THEN array_to_string(unexcused_tables, chr(10))
            ELSE 'Chưa có dữ liệu kiểm tra table trong ngày ' || strftime(check_day, '%Y-%m-%d') END AS body
FROM ({SPEC_VERDICT_SQL}) v WHERE outcome <> 'OK'
"""

BACKFILL_TEXT_ALERTS_SQL = f"SELECT check_day, subject, body FROM ({text_alerts_sql(VERDICTS_SQL)}) a"

WEEKEND_GATED_ALERTS_SQL = f"""
SELECT check_day, subject, body FROM ({text_alerts_sql(VERDICTS_SQL)}) a
WHERE NOT (reason = 'NO_CHECKS' AND dayofweek(check_day) IN (0, 6))
"""

BACKFILL_HTML_ALERTS_SQL = f"SELECT check_day, subject, html FROM ({html_alerts_sql(VERDICTS_SQL)}) a"

OPTIONAL_REGISTRY_VERDICTS_SQL = f"""
SELECT check_day, status, reason, no_data_tables, error_data_tables
FROM ({verdicts_sql(joined_sql(registry=False))}) v
"""

_ON_TIME_LOG = "SELECT * FROM check_log WHERE loaded_at < CAST(CAST(check_date AS DATE) + 1 AS TIMESTAMP)"

VERDICT_DRIFT_FROM_LATE_ROWS_SQL = f"""
WITH f AS ({VERDICTS_SQL}), o AS ({verdicts_sql(joined_sql(_ON_TIME_LOG))}),
n AS (SELECT f.check_day, o.status AS on_time_status, f.status AS final_status, o.reason AS on_time_reason,
             f.reason AS final_reason,
             CASE WHEN f.reason = 'NO_CHECKS' THEN []::VARCHAR[] ELSE list_concat(f.no_data_tables, f.error_data_tables) END AS fn,
             CASE WHEN o.reason = 'NO_CHECKS' THEN []::VARCHAR[] ELSE list_concat(o.no_data_tables, o.error_data_tables) END AS onames,
             (f.status <> o.status OR f.reason <> o.reason OR f.no_data_tables <> o.no_data_tables
              OR f.error_data_tables <> o.error_data_tables) AS changed
      FROM f JOIN o USING (check_day))
SELECT check_day, on_time_status, final_status, on_time_reason, final_reason,
       list_sort(list_filter(fn, lambda x: NOT list_contains(onames, x))) AS added_tables,
       list_sort(list_filter(onames, lambda x: NOT list_contains(fn, x))) AS dropped_tables
FROM n WHERE changed
"""

POLICY_COMPARISON_SQL = f"""
WITH v AS ({VERDICTS_SQL}),
s AS (SELECT check_day, list_sort(list_distinct(list(tbl_name))) AS spec_tables
      FROM ({_LATEST_CHECK_ROWS_SQL}) l
      WHERE NOT {cron_match_sql('schedule', 'check_date')}
      GROUP BY check_day),
c AS (SELECT v.check_day,
             CASE WHEN v.reason = 'NO_CHECKS' THEN []::VARCHAR[]
                  ELSE list_sort(list_distinct(list_concat(v.no_data_tables, v.error_data_tables))) END AS code_tables,
             coalesce(s.spec_tables, []::VARCHAR[]) AS spec_tables
      FROM v LEFT JOIN s USING (check_day))
SELECT check_day, code_tables, spec_tables,
       list_sort(list_filter(code_tables, lambda x: NOT list_contains(spec_tables, x))) AS only_code,
       list_sort(list_filter(spec_tables, lambda x: NOT list_contains(code_tables, x))) AS only_spec
FROM c
"""

PARTIAL_CHECK_DAYS_SQL = f"""
WITH d AS ({SPAN_SQL}),
c AS (SELECT check_day, count(DISTINCT tbl_name) AS n FROM ({JOINED_SQL}) j GROUP BY 1),
m AS (SELECT median(n) AS usual FROM c)
SELECT d.check_day, coalesce(c.n, 0) AS tables_checked, CAST(m.usual AS DOUBLE) AS usual_tables,
       coalesce(c.n, 0) / m.usual AS share, coalesce(c.n, 0) > 0 AND coalesce(c.n, 0) / m.usual < 0.5 AS partial
FROM d LEFT JOIN c USING (check_day), m
"""
