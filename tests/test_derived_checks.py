"""Queries without a reference query: approximate ones against exact answers, landing-derived
ones against rows parsed in plain Python and evaluated in DuckDB."""

import bisect
import os
import re

import pytest
from compare import duck
from gapwatch.plans import hygiene


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_tables_per_day_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r.check_day: r for r in hygiene.approx_tables_per_day(spark, folder).collect()}
    exact = duck(folder).sql(
        """SELECT CAST(check_date AS DATE) d, count(DISTINCT tbl_name) c,
                  count(DISTINCT tbl_name) FILTER (WHERE status IS NOT NULL AND status <> 'HAS_DATA') f
           FROM check_log WHERE check_date IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    good = 0
    for d, c, f in exact:
        r = got[d]
        for est, true in ((r.tables_checked, c), (r.tables_failing, f)):
            if true < 100:
                assert est == true
        good += all(abs(est - true) <= 0.05 * max(true, 1) for est, true in ((r.tables_checked, c), (r.tables_failing, f)))
    assert good >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_quantile_ranks_within_one_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = duck(folder).sql(
        """SELECT CAST(check_date AS DATE) d, list_sort(list((epoch_us(loaded_at) - epoch_us(check_date)) / 1e6))
           FROM (SELECT DISTINCT * FROM check_log) c WHERE check_date IS NOT NULL GROUP BY 1"""
    ).fetchall()
    exact = dict(rows)
    for r in hygiene.approx_load_delay_quantiles(spark, folder).collect():
        delays = exact[r.check_day]
        n = len(delays)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(delays, v - 1e-6), bisect.bisect_right(delays, v + 1e-6)
            assert hi > lo, (r.check_day, q, v)
            assert min(abs(k - q * n) for k in (lo, hi - 1, max(lo, min(hi - 1, int(q * n))))) <= 0.01 * n + 1


def _snapshot(name):
    m = re.search(r"meta_table_names_([0-9]{8})", name)
    return m.group(1) if m else ""
