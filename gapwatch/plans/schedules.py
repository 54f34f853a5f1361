"""Jobs about the expected-gap schedules themselves: lint, day-by-day matching, next excused moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.cron import (
    FIELD_PATTERN,
    FIELD_RANGES,

    cron_fields,
    cron_match_sql,
    with_cron_match,
    day_match_sql,
    field_match_sql,
    item_is_valid,
    item_low,
    item_high,
)
from gapwatch.sources.tables import read_check_log, read_registry

# Span of days the schedule matrix covers, and the start and horizon of the
# search for the next excused moment.
SPAN_START = dt.date(2025, 3, 1)
SPAN_END = dt.date(2025, 5, 31)
NEXT_FROM = dt.date(2025, 6, 1)
NEXT_HORIZON_DAYS = 400


def _schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct schedule strings of the log and registry with where they occur (NULL is one value)."""
    log = read_check_log(spark, folder).select(
        F.col("data_non_exists_time").alias("schedule"), F.lit(False).alias("in_registry"), F.lit(True).alias("in_log")
    )
    reg = read_registry(spark, folder).select(
        F.col("data_non_exists_time").alias("schedule"), F.lit(True).alias("in_registry"), F.lit(False).alias("in_log")
    )
    return log.unionByName(reg).groupBy("schedule").agg(
        F.max("in_registry").alias("in_registry"), F.max("in_log").alias("in_log")
    )


def cron_match_days(
    spark: SparkSession, folder: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """For every schedule in use and every day of the span: does it excuse that day's midnight?"""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    grid = _schedules(spark, folder).select("schedule", F.explode(days).alias("day"))
    return with_cron_match(grid, "schedule", "CAST(day AS TIMESTAMP_NTZ)", "matched")


def _field_problems(fields: Column) -> tuple[Column, Column]:
    """(bad items over all fields, any number or bound out of its field's range)."""

    def items(f: Column) -> Column:
        return F.when(f == "*", F.array().cast("array<string>")).otherwise(F.split(f, ",", -1))

    bad = F.flatten(F.transform(fields, lambda f: F.filter(items(f), lambda it: ~item_is_valid(it))))
    numeric = "^[0-9]+(-[0-9]+)?$"
    def outside(lo: int, hi: int):
        def test(it: Column) -> Column:
            bounds = (item_low(it), item_high(it))
            return it.rlike(numeric) & ((bounds[0] < lo) | (bounds[0] > hi) | (bounds[1] < lo) | (bounds[1] > hi))

        return test

    out_of_range = F.lit(False)
    for i, (lo, hi) in enumerate(FIELD_RANGES):
        out_of_range = out_of_range | F.exists(items(F.get(fields, i)), outside(lo, hi))
    return F.sort_array(F.array_distinct(bad)), out_of_range


def schedule_lint(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of every schedule string in use: EMPTY, FIELD_COUNT, OUT_OF_RANGE, BAD_ITEMS or OK."""
    s = _schedules(spark, folder).filter(F.col("schedule").isNotNull()).withColumn("f", cron_fields("schedule"))
    bad, out_of_range = _field_problems(F.col("f"))
    n = F.size("f")
    problem = (
        F.when(n == 0, F.lit("EMPTY"))
        .when(n != 5, F.lit("FIELD_COUNT"))
        .when(F.coalesce(out_of_range, F.lit(False)), F.lit("OUT_OF_RANGE"))
        .when(F.size(bad) > 0, F.lit("BAD_ITEMS"))
        .otherwise(F.lit("OK"))
    )
    return s.select(
        "schedule", n.cast("int").alias("fields"), "in_registry", "in_log", bad.alias("bad_items"), problem.alias("problem")
    )


def next_excused_time(
    spark: SparkSession, folder: str, start: dt.date = NEXT_FROM, horizon_days: int = NEXT_HORIZON_DAYS
) -> DataFrame:
    """For each registered (name, schedule) pair, the next whole minute its schedule excuses.

    Fields are ANDed independently, so the answer is the first matching day,
    at its first matching hour and minute; each distinct schedule is searched
    once over ``horizon_days`` days, 24 hours and 60 minutes.
    """
    pairs = (
        read_registry(spark, folder)
        .filter(F.col("full_tbl_schema_name").isNotNull())
        .select("full_tbl_schema_name", "data_non_exists_time")
        .distinct()
    )
    sched = pairs.select(F.col("data_non_exists_time").alias("s")).distinct().withColumn("f", cron_fields("s"))
    t0 = F.lit(start)
    first_day = day_match_sql("s", f"date_add(DATE'{start.isoformat()}', d)")
    day = F.expr(f"array_min(filter(sequence(0, {horizon_days - 1}), d -> {first_day}))")
    hour = F.expr(f"array_min(filter(sequence(0, 23), h -> coalesce({field_match_sql('get(f, 1)', 'h')}, false)))")
    minute = F.expr(f"array_min(filter(sequence(0, 59), m -> coalesce({field_match_sql('get(f, 0)', 'm')}, false)))")
    found = sched.select(
        "s",
        F.when(
            (F.size("f") == 5) & day.isNotNull() & hour.isNotNull() & minute.isNotNull(),
            F.make_timestamp_ntz(
                F.year(F.date_add(t0, day)),
                F.month(F.date_add(t0, day)),
                F.dayofmonth(F.date_add(t0, day)),
                hour,
                minute,
                F.lit(0),
            ),
        ).alias("next_match"),
    )
    return pairs.join(found, pairs["data_non_exists_time"].eqNullSafe(found["s"]), "left").select(
        "full_tbl_schema_name", "data_non_exists_time", "next_match"
    )




# --- reference SQL (DuckDB), an independent statement of the same results ---

CRON_MATCH_SQL = f"""
WITH s AS (SELECT data_non_exists_time AS schedule FROM check_log
           UNION SELECT data_non_exists_time FROM monitored_tables),
d AS (SELECT CAST(unnest(generate_series(DATE '{SPAN_START}', DATE '{SPAN_END}', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT s.schedule, d.day, {cron_match_sql('s.schedule', 'CAST(d.day AS TIMESTAMP)')} AS matched
FROM s, d
"""

# Brute force: every whole minute of the horizon, per distinct schedule.
NEXT_EXCUSED_TIME_SQL = f"""
WITH p AS (SELECT DISTINCT full_tbl_schema_name, data_non_exists_time FROM monitored_tables
           WHERE full_tbl_schema_name IS NOT NULL),
s AS (SELECT DISTINCT data_non_exists_time AS s FROM p WHERE data_non_exists_time IS NOT NULL),
m AS (SELECT unnest(generate_series(TIMESTAMP '{NEXT_FROM} 00:00:00',
              TIMESTAMP '{NEXT_FROM} 00:00:00' + INTERVAL {NEXT_HORIZON_DAYS} DAY - INTERVAL 1 MINUTE,
              INTERVAL 1 MINUTE)) AS t),
hit AS (SELECT s.s, min(m.t) AS next_match FROM s, m WHERE {cron_match_sql('s.s', 'm.t')} GROUP BY s.s)
SELECT p.full_tbl_schema_name, p.data_non_exists_time, hit.next_match
FROM p LEFT JOIN hit ON p.data_non_exists_time = hit.s
"""


def _lint_sql() -> str:
    def bint(x: str) -> str:
        return f"(CASE WHEN length(ltrim({x}, '0')) > 9 THEN 1000000000 ELSE TRY_CAST({x} AS BIGINT) END)"

    lo = bint("split_part(it, '-', 1)")
    hi = bint("CASE WHEN contains(it, '-') THEN split_part(it, '-', 2) ELSE it END")
    valid = f"(regexp_full_match(it, '[0-9]+') OR (regexp_full_match(it, '[0-9]+-[0-9]+') AND {lo} <= {hi}))"

    def items(f: str) -> str:
        return f"(CASE WHEN {f} = '*' THEN []::VARCHAR[] ELSE string_split({f}, ',') END)"

    outside = " OR ".join(
        f"len(list_filter({items(f'fs[{i + 1}]')}, lambda it: regexp_full_match(it, '[0-9]+(-[0-9]+)?') "
        f"AND ({lo} < {a} OR {lo} > {b} OR {hi} < {a} OR {hi} > {b}))) > 0"
        for i, (a, b) in enumerate(FIELD_RANGES)
    )
    return f"""
WITH s AS (SELECT schedule, bool_or(in_registry) AS in_registry, bool_or(in_log) AS in_log FROM (
             SELECT data_non_exists_time AS schedule, false AS in_registry, true AS in_log FROM check_log
             UNION ALL SELECT data_non_exists_time, true, false FROM monitored_tables) x
           WHERE schedule IS NOT NULL GROUP BY schedule),
f AS (SELECT *, regexp_extract_all(schedule, '{FIELD_PATTERN}') AS fs FROM s),
g AS (SELECT *, list_sort(list_distinct(flatten(list_transform(fs, lambda fld:
             list_filter({items('fld')}, lambda it: NOT {valid}))))) AS bad
      FROM f)
SELECT schedule, CAST(len(fs) AS INTEGER) AS fields, in_registry, in_log, bad AS bad_items,
       CASE WHEN len(fs) = 0 THEN 'EMPTY' WHEN len(fs) <> 5 THEN 'FIELD_COUNT'
            WHEN {outside} THEN 'OUT_OF_RANGE' WHEN len(bad) > 0 THEN 'BAD_ITEMS' ELSE 'OK' END AS problem
FROM g
"""


SCHEDULE_LINT_SQL = _lint_sql()
