"""Past forecasts against forecasts that are made anew from what each day could see."""

import datetime as dt
import random

from builders import check, write_tables
from pyspark.sql import functions as F

from gapwatch.plans import accuracy, forecast
from gapwatch.plans.core import evaluate
from gapwatch.sources.tables import read_check_log, read_registry


def test_equals_a_forecast_made_on_each_day(spark, scratch):
    """Random checks with late, revising and repeated rows, and two days without any."""
    draw, start = random.Random(4), dt.datetime(2025, 3, 1)
    rows = []
    for day in (0, 1, 2, 3, 6, 7, 8, 9, 10, 11):
        for table in range(7):
            for _ in range(draw.choice([0, 1, 1, 2])):
                at = start + dt.timedelta(days=day, hours=draw.randrange(24))
                status = "NO_DATA" if draw.random() < table / 6 else "HAS_DATA"
                loaded = at + dt.timedelta(hours=draw.choice([0, 0, 1, 30, 80]))
                rows += [check(f"T{table}", status, at.isoformat(), loaded=loaded.isoformat())] * draw.choice([1, 1, 2])
    folder = write_tables(spark, scratch, rows, [(f"T{table}", None) for table in range(6)])
    log, registry = read_check_log(spark, folder), read_registry(spark, folder)
    whole = evaluate(spark, log, registry)
    happened = {}
    for row in forecast.labelled_days(whole.table_days, whole.findings).collect():
        happened.setdefault(row.check_day, {})[row.tbl_name] = row.alerted
    expected = []
    for day, tables in sorted(happened.items()):
        seen = log.filter((F.col("check_date") < F.lit(day)) & (F.col("loaded_at") < F.lit(day)))
        ev = evaluate(spark, seen, registry)
        known = forecast.labelled_days(ev.table_days, ev.findings)
        made = [] if known.isEmpty() else forecast.forecast(known).collect()
        warned = {row.tbl_name for row in made if row.alert_probability >= 0.5} & set(tables)
        alerted = {name for name, label in tables.items() if label}
        hits = len(warned & alerted)
        expected.append((day, len(tables), len(alerted), len(warned), hits, hits / len(warned) if warned else None, hits / len(alerted) if alerted else None))
    got = sorted(map(tuple, accuracy.forecast_accuracy(spark, folder).collect()))
    assert got == expected
    assert sum(row[3] for row in expected) > 5


def test_no_checks_no_rows(spark, scratch):
    assert accuracy.forecast_accuracy(spark, write_tables(spark, scratch, [], [("A", None)])).collect() == []
