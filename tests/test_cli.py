"""The command line runs a job by name over a folder."""

import datetime as dt
import inspect
import os

import pytest

from gapwatch.__main__ import main
from gapwatch.plans import  digest, forecast, outages


def test_runs_a_single_day_job(spark, data_dir, capsys):
    main(["unexcused_failures", os.path.join(data_dir, "sf0.001"), "--as-of", "2025-04-14", "--show", "5"])
    out = capsys.readouterr().out
    assert "tbl_name" in out and "data_date" in out


def test_rejects_a_run_day_for_whole_log_jobs(spark, data_dir):
    with pytest.raises(SystemExit):
        main(["top_checked_tables", os.path.join(data_dir, "sf0.001"), "--as-of", dt.date(2025, 4, 14).isoformat()])
