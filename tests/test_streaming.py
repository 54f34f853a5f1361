"""Streams resumed from their checkpoint end where one batch run over the whole log ends."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import diff, duck

from gapwatch.streaming import ingest, latest


def _landing(data_dir: str, scratch: str, parts: int = 4):
    """The sf0.001 log cut into files in landing order, plus a file of re-delivered copies."""
    src = os.path.join(data_dir, "sf0.001")
    log = pq.read_table(os.path.join(src, "check_log.parquet"))
    log = log.sort_by([("loaded_at", "ascending")])
    n = log.num_rows
    cuts = [log.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    again = log.filter(pc.equal(pc.bit_wise_and(log["check_id"], 7), 0))
    cuts.append(again)
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    shutil.copy(os.path.join(src, "monitored_tables.parquet"), os.path.join(folder, "monitored_tables.parquet"))
    return folder, cuts, log


def _drop(folder: str, cuts, idx):
    for i in idx:
        pq.write_table(cuts[i], os.path.join(folder, f"check_log-{i:03d}.parquet"))


def _reference(folder: str, full_log):
    con = duck(folder)
    con.sql("DROP VIEW IF EXISTS check_log")
    con.register("check_log_arrow", full_log)
    con.sql("CREATE VIEW check_log AS SELECT * FROM check_log_arrow")
    return con


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest.stream_ingest_check_log, ingest.STREAM_INGEST_CHECK_LOG_SQL),
        (latest.stream_latest_failure, latest.STREAM_LATEST_FAILURE_SQL),
    ],
)
def test_restart_gives_the_batch_result(spark, data_dir, scratch, job, sql):
    folder, cuts, log = _landing(data_dir, scratch)
    base = os.path.join(scratch, "state")
    _drop(folder, cuts, [0, 1])
    job(spark, folder, base=base).collect()
    _drop(folder, cuts, [2, 3, 4])
    got = job(spark, folder, base=base).collect()
    expected = _reference(folder, log).sql(sql).fetchall()
    problem = diff(got, expected)
    assert not problem, problem
