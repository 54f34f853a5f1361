"""Readers of the stored input tables, always with explicit schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gapwatch import schemas as S

TABLE_SCHEMAS = {
    "check_log": S.CHECK_LOG_SCHEMA,
    "monitored_tables": S.REGISTRY_SCHEMA,
    "landing_lines": S.LANDING_LINES_SCHEMA,
    "verdict_docs": S.VERDICT_DOCS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table (Parquet) of ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_check_log(spark: SparkSession, folder: str) -> DataFrame:
    """The check log; where none was delivered it has no rows, and so nothing to report."""
    log = read_optional(spark, folder, "check_log")
    return spark.createDataFrame([], S.CHECK_LOG_SCHEMA) if log is None else log


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monitored_tables")


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def read_verdict_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "verdict_docs")


def _is_missing_path(exc: AnalysisException) -> bool:
    return exc.getCondition() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, or None when it does not exist (a run without that input)."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return None
        raise
