"""The warehouse checks feed the daily verdict; digests and the list alert."""

import datetime as dt
import os

import pytest
from builders import check
from compare import diff, duck

from gapwatch.plans import daily, digest, warehouse


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_day_of_every_table(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    got = warehouse.check_warehouse_tables(spark, folder).collect()
    problem = diff(got, duck(folder).sql(warehouse.CHECK_WAREHOUSE_TABLES_SQL).fetchall())
    assert not problem, problem


def test_results_feed_the_alert(spark, scratch):
    """No order is dated 3 March, so the check of 4 March reports the table."""
    rows = {"orders": ("o_orderdate", ["2025-03-01", "2025-03-02", "2025-03-04", None]), "lineitem": ("l_shipdate", [None]), "events": ("ts", ["2025-03-03"])}
    for table, (column, days) in rows.items():
        dates = [(dt.datetime.fromisoformat(d) if d else None,) for d in days]
        spark.createDataFrame(dates, f"{column} timestamp_ntz").write.parquet(f"{scratch}/in/{table}.parquet")
    for _ in range(2):  # a rerun replaces its days
        assert warehouse.check_warehouse_tables(spark, f"{scratch}/in", f"{scratch}/log").count() == 5
    verdict = daily.daily_verdict(spark, f"{scratch}/log", dt.date(2025, 3, 4)).first()
    assert (verdict.status, verdict.no_data_tables) == ("NO_DATA", ["DWH.ORDERS"])
    assert daily.daily_verdict(spark, f"{scratch}/log", dt.date(2025, 3, 5)).first().message == "Data OK"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_digest_equals_reference_sql(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    problem = diff(digest.alert_digest(spark, folder).collect(), duck(folder).sql(digest.ALERT_DIGEST_SQL).fetchall())
    assert not problem, problem
