"""Column-level building blocks: cron matching, time parsing, CSV and text helpers."""

from gapwatch.functions.cron import (
    cron_field_match,
    cron_fields,
    cron_match,
    schedule_weekday,
)
from gapwatch.functions.times import (
    data_date,
    day_start,
    parse_check_time,
    parse_export_time,
)

__all__ = [
    "cron_field_match",
    "cron_fields",
    "cron_match",
    "schedule_weekday",
    "data_date",
    "day_start",
    "parse_check_time",
    "parse_export_time",
]
