"""Declared schemas, report tiers and export headers.

These are the fixed facts of the weekly live-connections report: the shape of the
two warehouse tables it reads, the three subscription tiers it breaks totals into,
and the header line of the file it exports.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Weekly connection snapshot (the fact table), in stored order.
DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("applicationname", T.StringType()),
        T.StructField("masterappidshort", T.StringType()),
        T.StructField("masterappid", T.LongType()),
        T.StructField("sub_type", T.StringType()),
        T.StructField("current_flag", T.IntegerType()),
        T.StructField("weekenddate", T.DateType()),
        T.StructField("realmid", T.LongType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)

# Application master (the dimension table).
MASTER_SCHEMA = T.StructType(
    [
        T.StructField("masterappid", T.LongType()),
        T.StructField("apptoken", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)

# Scheduled export runs.
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("csv_dir", T.StringType()),
        T.StructField("upload_url", T.StringType()),
    ]
)

# The six detail columns the report reads, in report order.
REPORT_INPUT_COLUMNS = (
    "applicationname",
    "masterappidshort",
    "masterappid",
    "sub_type",
    "current_flag",
    "weekenddate",
)

# Report tiers: stored sub_type value -> report column. Matched exactly.
REPORT_TIERS = {
    "QBO Sub": "qbosub",
    "QBO Free": "qbofree",
    "QBO Trial": "qbotrial",
}

# Grouping keys of the live-connections report.
REPORT_KEYS = ("applicationname", "masterappidshort", "apptoken")

# Report columns, in order.
REPORT_COLUMNS = REPORT_KEYS + ("total", "qbosub", "qbofree", "qbotrial")

# Export file layout: report column -> header, in file order.
EXPORT_HEADERS = (
    ("applicationname", "Application Name"),
    ("masterappidshort", "Appid"),
    ("apptoken", "Application Token"),
    ("total", "Total"),
    ("qbosub", "Qbo Sub"),
    ("qbofree", "Qbo Free"),
    ("qbotrial", "Qbo Trial"),
)

# Export file name: prefix, then the run time in this Spark datetime pattern, then suffix.
EXPORT_FILE_PREFIX = "Appliveconnections-"
EXPORT_STAMP_PATTERN = "dd-MM-yyyy-HH-mm-ss"
EXPORT_FILE_SUFFIX = ".csv"

# Default statement timeout of the weekly extract, in seconds (0 means no limit).
DEFAULT_STATEMENT_TIMEOUT_S = 100000


def header_field_name(header: str) -> str:
    """Column name for an export header: lower case, blanks as underscores."""
    return header.lower().replace(" ", "_")


EXPORT_FIELD_NAMES = tuple(header_field_name(h) for _, h in EXPORT_HEADERS)
