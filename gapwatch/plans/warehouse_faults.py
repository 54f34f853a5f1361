"""Faulty rows of the warehouse tables, day by day: the checks behind ERROR_DATA."""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch import schemas as S
from gapwatch.plans.warehouse import CHECKED_TABLES, as_check_log
from gapwatch.workspace import run_folder

#: Key columns of each checked table, and the table and column that each parent key points to.
KEYS = {
    "orders": (("o_orderkey",), {"o_custkey": ("customer", "c_custkey")}),
    "lineitem": (
        ("l_orderkey", "l_linenumber"),
        {"l_orderkey": ("orders", "o_orderkey"), "l_partkey": ("part", "p_partkey"), "l_suppkey": ("supplier", "s_suppkey")},
    ),
    "events": (("event_id",), {}),
}


def faulty_rows(rows: DataFrame, date_column: str, key: tuple[str, ...], parents: dict[str, DataFrame]) -> DataFrame:
    """Rows with at least one fault, and the array ``faults`` that names them.

    MISSING_VALUE: the date, a key or a parent key is NULL.  DUPLICATE_KEY: another
    row has the same key.  NO_PARENT: a parent key is not in its one-column table.
    What rows are joined with has each key once, so copies never multiply.
    """
    columns = rows.columns
    missing = reduce(or_, (F.col(name).isNull() for name in {date_column, *key, *parents}))
    repeated = rows.dropna(subset=list(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    rows = rows.join(repeated, list(key), "left")
    orphaned = F.lit(False)
    for column, parent in parents.items():
        rows = rows.join(parent.toDF(column).dropna().distinct().withColumn(f"_{column}_known", F.lit(True)), column, "left")
        orphaned = orphaned | (F.col(column).isNotNull() & F.col(f"_{column}_known").isNull())
    faults = F.array_compact(
        F.array(
            F.when(missing, "MISSING_VALUE"),
            F.when(F.col("_copies").isNotNull(), "DUPLICATE_KEY"),
            F.when(orphaned, "NO_PARENT"),
        )
    )
    return rows.withColumn("faults", faults).filter(F.size("faults") > 0).select(*columns, "faults")


def check_warehouse_faults(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows per table, day and fault; the rows themselves go to a quarantine, and the findings to a check log.

    ``out`` is a new folder.  It gets quarantine/<table>, every faulty row with
    its faults, and check_log.parquet, with one ERROR_DATA check for each day on
    which a table has faulty rows, where the daily jobs can read it.
    """
    out = out or run_folder(spark, "check_warehouse_faults")

    def table(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

    counts = None
    for file, name, date_column in CHECKED_TABLES:
        key, parents = KEYS[file]
        known = {column: table(parent).select(parent_key) for column, (parent, parent_key) in parents.items()}
        quarantine = os.path.join(out, "quarantine", file)
        faulty_rows(table(file), date_column, key, known).write.parquet(quarantine)
        stored = spark.read.parquet(quarantine).select(F.to_date(date_column).alias("data_day"), F.explode("faults").alias("fault"))
        counted = stored.groupBy("data_day", "fault").agg(F.count(F.lit(1)).alias("faulty_rows")).withColumn("tbl_name", F.lit(name))
        counts = counted if counts is None else counts.unionByName(counted)
    found = counts.select("tbl_name", "data_day", F.date_add("data_day", 1).alias("check_day"), "fault", "faulty_rows")
    notes = F.array_join(F.sort_array(F.collect_list(F.format_string("%s: %d rows", "fault", "faulty_rows"))), ", ")
    checks = found.filter(F.col("check_day").isNotNull()).groupBy("tbl_name", "check_day").agg(notes.alias("note"))
    as_check_log(checks.withColumn("status", F.lit(S.ERROR_DATA))).drop("check_day").write.parquet(os.path.join(out, "check_log.parquet"))
    return found


# --- reference SQL (DuckDB): every fault looked up row by row ---


def _faults_sql(file: str, name: str, date_column: str) -> str:
    key, parents = KEYS[file]
    nulls = " OR ".join(f"t.{column} IS NULL" for column in (date_column, *key, *parents))
    same = " AND ".join(f"o.{column} = t.{column}" for column in key)
    orphans = " OR ".join(
        f"(t.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = t.{column}))"
        for column, (parent, parent_key) in parents.items()
    )
    tests = {"MISSING_VALUE": nulls, "DUPLICATE_KEY": f"(SELECT count(*) FROM {file} o WHERE {same}) > 1", "NO_PARENT": orphans or "false"}
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS tbl_name, CAST({date_column} AS DATE) AS data_day, CAST({date_column} AS DATE) + 1 AS check_day,
                   '{fault}' AS fault, count(*) AS faulty_rows FROM {file} t WHERE {test} GROUP BY 2"""
        for fault, test in tests.items()
    )


CHECK_WAREHOUSE_FAULTS_SQL = " UNION ALL ".join(_faults_sql(*table) for table in CHECKED_TABLES)
