"""Run one gapwatch job from the command line (or with ``spark-submit``).

    python -m gapwatch unexcused_failures /data/dq --as-of 2025-04-14
    spark-submit gapwatch/__main__.py backfill_verdicts /data/dq --show 0

The folder holds the stored tables (check_log.parquet, monitored_tables.parquet,
landing_lines.parquet, verdict_docs.parquet).  The session's own settings
apply; ``--show`` prints that many result rows (0 only runs the job).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from gapwatch.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gapwatch", description="Run a gapwatch job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run day of single-day jobs (YYYY-MM-DD)")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"gapwatch-{args.job}").getOrCreate()
    job = JOBS[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} covers the whole log and takes no --as-of")
        kwargs["as_of"] = args.as_of
    result = job(spark, args.folder, **kwargs)
    if args.show > 0:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
