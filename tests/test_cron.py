"""The schedule dialect: a truth table of the matching rule, in Spark and in the reference SQL."""

import datetime as dt

import duckdb
import pytest

from gapwatch.functions.cron import cron_match, cron_match_sql, schedule_weekday

# (schedule, time, expected).  2024-01-06 is a Saturday.
TRUTH = [
    ("* * * * *", "2024-01-08 07:50", True),
    ("* * * * 0,1", "2024-01-06 07:50", True),
    ("* * * * 0,1", "2024-01-07 07:50", True),
    ("* * * * 0,1", "2024-01-08 07:50", False),
    ("* * * * 2,3,4,5", "2024-01-12 07:50", False),
    ("* * * * 2-6", "2024-01-12 07:50", True),
    ("* * * * 7", "2024-01-06 07:50", False),
    ("* * * * 6-1", "2024-01-06 07:50", False),
    ("50 07 * * *", "2024-01-08 07:50", True),
    ("0-49 * * * *", "2024-01-08 07:50", False),
    ("* * 1-3,8 1 *", "2024-01-08 07:50", True),
    ("* * * 2 *", "2024-01-08 07:50", False),
    ("* * 8 * 0", "2024-01-08 07:50", False),
    ("*/5 * * * *", "2024-01-08 07:50", False),
    ("* * * * MON", "2024-01-08 07:50", False),
    ("* * * * MON,2", "2024-01-08 07:50", True),
    ("* * * * *,5", "2024-01-08 07:50", False),
    ("* * * * +2", "2024-01-08 07:50", False),
    ("* * * * -2", "2024-01-08 07:50", False),
    ("\t*  * * * 2\t", "2024-01-08 07:50", True),
    ("* * * * 2", "2024-01-08 07:50", True),
    ("* * * *", "2024-01-08 07:50", False),
    ("* * * * * *", "2024-01-08 07:50", False),
    (None, "2024-01-08 07:50", False),
    ("", "2024-01-08 07:50", False),
    ("* * * * 1-2-3", "2024-01-08 07:50", False),
    ("* * * * 1-2-3,2", "2024-01-08 07:50", True),
    ("* * * * 0,,2", "2024-01-08 07:50", True),
    ("0000050 7 * * *", "2024-01-08 07:50", True),
    ("0-99999999999999999999 * * * *", "2024-01-08 07:50", True),
    ("* * 29 2 *", "2024-02-29 07:50", True),
    ("* * * * ２", "2024-01-08 07:50", False),
]


@pytest.fixture(scope="module")
def truth_df(spark):
    rows = [(s, dt.datetime.fromisoformat(t), e) for s, t, e in TRUTH]
    return spark.createDataFrame(rows, "schedule string, at timestamp_ntz, expected boolean")


def test_spark_truth_table(truth_df):
    out = truth_df.select("schedule", "expected", cron_match("schedule", "at").alias("got")).collect()
    wrong = [(r.schedule, r.expected, r.got) for r in out if r.got is not r.expected]
    assert not wrong


def test_sql_truth_table():
    con = duckdb.connect()
    for s, t, expected in TRUTH:
        got = con.execute(f"SELECT {cron_match_sql('s', 't')} FROM (SELECT ? AS s, CAST(? AS TIMESTAMP) AS t)", [s, t]).fetchall()[0][0]
        assert got is expected, (s, t)


def test_weekday_numbering(spark):
    days = [dt.date(2024, 1, 6) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.w for r in df.select(schedule_weekday("d").alias("w")).collect()] == [0, 1, 2, 3, 4, 5, 6]


def test_never_null(spark):
    df = spark.createDataFrame([(None, None), ("* * * * *", None)], "s string, t timestamp_ntz")
    assert [r.m for r in df.select(cron_match("s", "t").alias("m")).collect()] == [False, False]
