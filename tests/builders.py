"""Small hand-built check logs and registries, written as Parquet folders like the stored tables."""

from __future__ import annotations

import datetime as dt
import os

from gapwatch import schemas as S

LATE_ENOUGH = "2030-01-01 00:00:00"


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def check(name, status, when, note=None, schedule=None, loaded=LATE_ENOUGH):
    """One check-log row without its id; loaded_at defaults to long after every check."""
    return (name, status, ts(when), note, schedule, ts(loaded))


def write_tables(spark, folder: str, checks=None, registry=None, landing=None, docs=None) -> str:
    """Write the given rows as the stored tables of ``folder``; None leaves a table out."""
    os.makedirs(folder, exist_ok=True)
    if checks is not None:
        rows = [(i + 1, *r) for i, r in enumerate(checks)]
        spark.createDataFrame(rows, S.CHECK_LOG_SCHEMA).write.parquet(os.path.join(folder, "check_log.parquet"))
    if registry is not None:
        spark.createDataFrame(registry, S.REGISTRY_SCHEMA).write.parquet(os.path.join(folder, "monitored_tables.parquet"))
    if landing is not None:
        spark.createDataFrame(landing, S.LANDING_LINES_SCHEMA).write.parquet(os.path.join(folder, "landing_lines.parquet"))
    if docs is not None:
        spark.createDataFrame(docs, S.VERDICT_DOCS_SCHEMA).write.parquet(os.path.join(folder, "verdict_docs.parquet"))
    return folder
