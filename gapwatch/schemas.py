"""Table schemas, status vocabulary and the fixed wording of verdicts and alerts."""

from __future__ import annotations

from pyspark.sql import types as T

# --- input tables -----------------------------------------------------------

CHECK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("tbl_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("check_date", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
        T.StructField("data_non_exists_time", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("full_tbl_schema_name", T.StringType()),
        T.StructField("data_non_exists_time", T.StringType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

VERDICT_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_path", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Delivered CSV files: every column is read as a string, in file order.
CHECK_CSV_SCHEMA = T.StructType(
    [
        T.StructField("TBL_NAME", T.StringType()),
        T.StructField("STATUS", T.StringType()),
        T.StructField("CHECK_DATE", T.StringType()),
        T.StructField("NOTE", T.StringType()),
        T.StructField("DATA_NON_EXISTS_TIME", T.StringType()),
    ]
)
REGISTRY_CSV_SCHEMA = T.StructType(
    [
        T.StructField("full_tbl_schema_name", T.StringType()),
        T.StructField("data_non_exists_time", T.StringType()),
    ]
)

# A stored verdict document (one JSON object).
VERDICT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("no_data_tables", T.ArrayType(T.StringType())),
        T.StructField("error_data_tables", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Header lines of the delivered files.
CHECK_CSV_HEADER = "TBL_NAME,STATUS,CHECK_DATE,NOTE,DATA_NON_EXISTS_TIME"
REGISTRY_CSV_HEADER = "full_tbl_schema_name,data_non_exists_time"
EXPORT_CSV_HEADER = '"TBL_NAME","STATUS","CHECK_DATE","NOTE","DATA_NON_EXISTS_TIME"'

# File-name prefixes of the three kinds of landing file.
CHECK_FILE_PREFIX = "incoming/tbl_data_check_"
REGISTRY_FILE_PREFIX = "incoming/meta_table_names_"
EXPORT_FILE_PREFIX = "exports/dq_export_"

# --- statuses ---------------------------------------------------------------

HAS_DATA = "HAS_DATA"
NO_DATA = "NO_DATA"
ERROR_DATA = "ERROR_DATA"
OK = "OK"
KNOWN_STATUSES = (HAS_DATA, NO_DATA, ERROR_DATA)
FINDING_STATUSES = (NO_DATA, ERROR_DATA)
VERDICT_STATUSES = (OK, NO_DATA, ERROR_DATA)

MATCH = "MATCH"
UNMATCH = "UNMATCH"

# Why a day got its verdict.
NO_INPUT = "NO_INPUT"  # no check log at all
NO_CHECKS = "NO_CHECKS"  # no check of a registered table on the day
NO_FAILURES = "NO_FAILURES"  # nothing failed
SUPPRESSED = "SUPPRESSED"  # failures, all excused or of unknown status
ALERT = "ALERT"  # unexcused missing or faulty data
ALERTING_REASONS = (NO_CHECKS, ALERT)

# --- wording ----------------------------------------------------------------
# Verdict messages and mail texts, in Vietnamese as the data team receives
# them.  {day} is the run day as YYYY-MM-DD.
NO_CHECKS_ITEM = "No data quality check records found for {day}"
NO_CHECKS_ITEM_PHRASE = "No data quality check records found"
MESSAGE_NO_CHECKS = "Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày {day}"
MESSAGE_PROBLEM = "TH2: Spark phát hiện vấn đề dữ liệu trong ngày {day}"
MESSAGE_NO_FAILURES = "Data OK"
MESSAGE_SUPPRESSED = "No failure of {day} needs attention"
MESSAGE_NO_INPUT = "No data file"

TEXT_SUBJECT_NO_CHECKS = "[DWH_ALERT][TH1] Chưa có dữ liệu kiểm tra table trong ngày {day}"
TEXT_BODY_NO_CHECKS = "TH1: Spark phát hiện chưa có dữ liệu kiểm tra table trong ngày {day}."
TEXT_SUBJECT_ALERT = "[DWH_ALERT][TH1] Data Quality Alert [{day}]"
TEXT_BODY_INTRO = "TH1: Spark phát hiện vấn đề dữ liệu trong ngày {day}."
TEXT_NO_DATA_HEADER = "Status = NO_DATA\nDanh sách bảng thiếu dữ liệu:\n"
TEXT_ERROR_DATA_HEADER = "Status = ERROR_DATA\nDanh sách bảng có dữ liệu lỗi:\n"

HTML_SUBJECT_NO_CHECKS = "[DWH_ALERT][TH2] Chưa có dữ liệu kiểm tra table trong ngày {day}"
HTML_SUBJECT_ALERT = "[DWH_ALERT][TH2] Data Quality Alert [{day}]"
HTML_NO_DATA_HEADER = "<h2>Status = NO_DATA</h2><p>Danh sách bảng thiếu dữ liệu:</p><ul>"
HTML_ERROR_DATA_HEADER = "<h2>Status = ERROR_DATA</h2><p>Danh sách bảng có dữ liệu lỗi:</p><ul>"

# The mail of the latest-check procedure: one list, whatever the status, and a
# line for the job's own log when nothing is missing.
LIST_SUBJECT = "[DWH_ALERT] Thiếu dữ liệu trong ngày {day}"
LIST_SUBJECT_NO_CHECKS = "[DWH_ALERT] Chưa có dữ liệu kiểm tra table trong ngày {day}"
LIST_BODY_NO_CHECKS = "Chưa có dữ liệu kiểm tra table trong ngày {day}"
LIST_COMPLETE = "Dữ liệu trong ngày đã đủ - {day}"

# Used when a job is not told who sends and who receives its messages.
DEFAULT_SENDER = "gapwatch@localhost"
DEFAULT_RECIPIENT = "data-owners@localhost"
TEXT_CONTENT_TYPE = "text/plain"
HTML_CONTENT_TYPE = "text/html"
