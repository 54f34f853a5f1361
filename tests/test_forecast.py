"""The failure forecast: held-out accuracy beats the base rate, and its features see only the past."""

import datetime as dt
import os


from gapwatch.plans import forecast
from gapwatch.sources.tables import read_check_log, read_registry


def test_beats_base_rate_on_held_out_days(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    r = forecast.holdout_scores(spark, read_check_log(spark, folder), read_registry(spark, folder))
    assert r["rows"] > 1000
    assert r["model_brier"] < r["base_brier"]


def test_one_row_per_table_with_a_probability(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = forecast.failure_forecast(spark, folder).collect()
    names = [r.tbl_name for r in rows]
    assert len(names) == len(set(names))
    assert all(0.0 <= r.alert_probability <= 1.0 for r in rows)


def test_features_use_only_earlier_days(spark):
    day = dt.date(2025, 4, 1)
    rows = [("T", day + dt.timedelta(days=i), a) for i, a in enumerate([1, 1, 0, 1])]
    days = spark.createDataFrame(rows, "tbl_name string, check_day date, alerted int")
    got = forecast.with_features(days).orderBy("check_day").collect()
    assert [r.alerted_last_day for r in got] == [0, 1, 1, 0]
    assert [r.recent_alert_days for r in got] == [0, 1, 2, 2]



def test_forecast_is_for_the_next_day_not_the_last_one(spark):
    """Tables that alert every Monday are likely to alert on a Monday and unlikely to on a Tuesday."""
    start = dt.date(2025, 3, 3)  # a Monday
    rows = [(f"T{t}", start + dt.timedelta(days=i), int(i % 7 == 0)) for t in range(8) for i in range(57)]
    chance = {}
    for last in (55, 56):  # the log ends on a Sunday, then on a Monday
        known = [r for r in rows if r[1] <= start + dt.timedelta(days=last)]
        days = spark.createDataFrame(known, "tbl_name string, check_day date, alerted int")
        got = forecast.forecast(days).collect()
        assert {r.forecast_day for r in got} == {start + dt.timedelta(days=last + 1)}
        chance[last] = min(r.alert_probability for r in got), max(r.alert_probability for r in got)
    assert chance[55][0] > 0.5 > 0.2 > chance[56][1]
