"""Runnable jobs.  Each public job takes (spark, folder) and returns a DataFrame.

``folder`` holds the stored input tables (check_log, monitored_tables,
landing_lines, verdict_docs) as Parquet.  Jobs that persist results write
them under the session's shared checkpoint directory (see ``workspace``).
"""
