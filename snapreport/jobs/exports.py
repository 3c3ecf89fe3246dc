"""The weekly export: report, file, delivery; and its scheduled, split and backfill forms.

The report is materialized once with ``checkpoint()`` (in the shared checkpoint folder,
so a lost executor does not recompute the scan), checked, sorted into file order and
written by Spark; committed files are then moved to their run-stamped names and posted
from the executors.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreport.functions.stamps import export_file_name, export_file_name_for, part_file_name
from snapreport.functions.text import as_text, null_columns
from snapreport.operators.ordering import total_as_text_order, total_numeric_order, with_position
from snapreport.operators.snapshot import latest_week
from snapreport.plans import report as report_plans
from snapreport.plans.restated import changes_between_runs
from snapreport.schema import EXPORT_FIELD_NAMES, EXPORT_HEADERS, REPORT_COLUMNS, REPORT_KEYS
from snapreport.session import fresh_dir, materialize
from snapreport.sinks.csv_export import (
    LINE_END,
    csv_line,
    export_lines,
    read_export_files,
    render_lines,
    write_rendered,
    write_single_csv,
)
from snapreport.sinks.delivery import MANIFEST_SCHEMA, deliver_and_keep
from snapreport.sinks.storage import Storage
from snapreport.sinks.weekly_store import read_by_week, rows_per_week, store_by_week
from snapreport.sources.database import live_connections_from_db
from snapreport.sources.files import bind_columns, read_detail, read_master, read_runs

log = logging.getLogger(__name__)


class NullInReportError(ValueError):
    """The strict policy found a NULL in the report; nothing was written or sent."""


@dataclass
class ExportResult:
    """What one export run produced."""

    data_lines: int
    files: list[str] = field(default_factory=list)
    manifest: DataFrame | None = None


def file_order(order: str) -> list[Column]:
    """``"text"``: Total compared as text (the file's order); ``"numeric"``: as a number."""
    if order == "text":
        return total_as_text_order()
    if order == "numeric":
        return total_numeric_order()
    raise ValueError(f"unknown order {order!r}")


def export_report(
    spark: SparkSession,
    report: DataFrame,
    folder: str,
    run_ts: dt.datetime,
    upload_url: str | None,
    order: str = "text",
    on_null: str = "empty",
    max_lines: int | None = None,
    transport=None,
    max_attempts: int = 3,
) -> ExportResult:
    """Write ``report`` as the run-stamped export file(s) in ``folder`` and deliver them.

    Steps: bind the seven report columns by name (a missing one fails the run); stop
    with nothing written or sent when the report is empty; under ``on_null="error"``
    fail on any NULL before writing; write one file (or parts of ``max_lines`` lines,
    each with the header) and move it to its name only after Spark has committed it;
    post each file and keep the manifest; fail when a file was not delivered.
    """
    rows = materialize(bind_columns(report, REPORT_COLUMNS))
    n = rows.count()
    log.info("report has %d rows", n)
    if n == 0:
        log.info("empty report: nothing written or sent")
        return ExportResult(0)
    if on_null == "error":
        nulls = null_columns(rows)
        if nulls:
            raise NullInReportError(f"NULL in report column {nulls[0]}; nothing written")
    elif on_null != "empty":
        raise ValueError(f"unknown NULL policy {on_null!r}")
    name = export_file_name_for(run_ts)
    order_cols = file_order(order)
    if max_lines is None:
        files = [write_single_csv(spark, export_lines(rows, order_cols), folder, name)]
    else:
        files = write_parts(spark, rows, order_cols, folder, name, max_lines)
    manifest = None
    if upload_url is not None:
        manifest = deliver_and_keep(
            spark,
            [(f, upload_url) for f in files],
            f"{folder.rstrip('/')}/_manifests/{name}",
            transport,
            max_attempts,
        )
    log.info("wrote %d data lines to %s", n, ", ".join(files))
    return ExportResult(n, files, manifest)


def write_parts(
    spark: SparkSession,
    rows: DataFrame,
    order: Sequence[Column],
    folder: str,
    file_name: str,
    max_lines: int,
) -> list[str]:
    """Cut the ordered lines into consecutive parts of ``max_lines`` and write one file each.

    Positions come from a parallel sort (:func:`with_position`); each part's rows are
    hashed to one task and sorted by line inside it, so every part is one file with
    its own header. Committed parts are moved to stable names
    (:func:`part_file_name`), which a repeat run reproduces. Later parts of an earlier run
    with the same stamp would mix with these, so the run fails before it writes any.
    """
    if max_lines < 1:
        raise ValueError("max_lines must be at least 1")
    pos = with_position(rows, order, "_pos")
    cut = pos.select(
        (F.floor((F.col("_pos") - 1) / max_lines) + 1).cast("int").alias("part"),
        F.col("_pos"),
        *[as_text(c).alias(h) for c, h in EXPORT_HEADERS],
    )
    n_parts = -(-rows.count() // max_lines)
    store = Storage(spark)
    stem = part_file_name(file_name, 1).removesuffix("00001.csv")
    surplus = part_file_name(file_name, n_parts)
    left = [name for name, _ in store.list_files(folder) if name.startswith(stem) and (len(name), name) > (len(surplus), surplus)]
    if left:
        raise FileExistsError(f"{folder} holds later parts of a longer run with this stamp: {', '.join(left[:5])}")
    out = []
    with store.staging(folder) as staging:
        (
            cut.repartition(n_parts, "part")
            .sortWithinPartitions("part", "_pos")
            .select("part", csv_line([h for _, h in EXPORT_HEADERS], (F.col("_pos") - 1) % max_lines == 0))
            .write.partitionBy("part")
            .text(staging, lineSep=LINE_END)
        )
        for part in range(1, n_parts + 1):
            found = [f"{staging}/part={part}/{name}" for name, _ in store.list_files(f"{staging}/part={part}")]
            if len(found) != 1:
                raise OSError(f"part {part}: expected one file, found {len(found)}")
            target = f"{folder.rstrip('/')}/{part_file_name(file_name, part)}"
            store.replace(found[0], target)
            out.append(store.qualify(target))
    return out


def read_back(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Data lines of the written file(s): ``line`` and the seven header fields."""
    if not files:
        return spark.createDataFrame([], "line int, " + ", ".join(f"{n} string" for n in EXPORT_FIELD_NAMES))
    return read_export_files(spark, files).select("line", *EXPORT_FIELD_NAMES)


def _default_folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    return folder or fresh_dir(spark, purpose)


def export_live_connections(
    spark: SparkSession,
    tables_dir: str,
    upload_url: str,
    folder: str | None = None,
    run_ts: dt.datetime | None = None,
    order: str = "text",
    on_null: str = "empty",
    transport=None,
) -> DataFrame:
    """The weekly job end to end; returns the file's data lines as read back.

    ``run_ts`` defaults to the current local wall-clock time. The file is posted to
    ``upload_url``; credentials go into the headers of the ``transport``.
    """
    folder = _default_folder(spark, folder, "exports")
    report = report_plans.live_connections(read_detail(spark, tables_dir), read_master(spark, tables_dir))
    result = export_report(
        spark,
        report,
        folder,
        run_ts or dt.datetime.now(),
        upload_url,
        order=order,
        on_null=on_null,
        transport=transport,
    )
    return read_back(spark, result.files)


def export_from_database(
    spark: SparkSession,
    database_url: str,
    upload_url: str,
    folder: str,
    run_ts: dt.datetime | None = None,
    order: str = "text",
    on_null: str = "empty",
    transport=None,
    **connection,
) -> DataFrame:
    """The weekly job with both tables read from a relational database; the file's data lines.

    ``connection`` goes to :func:`snapreport.sources.database.live_connections_from_db`:
    statement timeout ``timeout_s``, ``driver``, ``properties`` such as user and password.
    A failed statement ends the run before any file is written or sent.
    """
    report = live_connections_from_db(spark, database_url, **connection)
    result = export_report(
        spark, report, folder, run_ts or dt.datetime.now(), upload_url, order=order, on_null=on_null, transport=transport
    )
    return read_back(spark, result.files)


def export_numeric_order(spark: SparkSession, tables_dir: str, upload_url: str, **kw) -> DataFrame:
    """The weekly export with lines ordered by Total as a number."""
    return export_live_connections(spark, tables_dir, upload_url, order="numeric", **kw)


def export_strict_nulls(spark: SparkSession, tables_dir: str, upload_url: str, **kw) -> DataFrame:
    """The weekly export that fails, writing and sending nothing, on any NULL in the report."""
    return export_live_connections(spark, tables_dir, upload_url, on_null="error", **kw)


def export_split_parts(
    spark: SparkSession,
    tables_dir: str,
    upload_url: str,
    max_lines: int = 20,
    folder: str | None = None,
    run_ts: dt.datetime | None = None,
    transport=None,
) -> DataFrame:
    """The weekly export cut into files of at most ``max_lines`` data lines each."""
    folder = _default_folder(spark, folder, "exports")
    report = report_plans.live_connections(read_detail(spark, tables_dir), read_master(spark, tables_dir))
    result = export_report(
        spark, report, folder, run_ts or dt.datetime.now(), upload_url,
        max_lines=max_lines, transport=transport,
    )
    if not result.files:
        return spark.createDataFrame(
            [], "part int, line int, " + ", ".join(f"{n} string" for n in EXPORT_FIELD_NAMES)
        )
    lines = read_export_files(spark, result.files)
    part = F.regexp_extract(F.col("file_name"), r"-part-(\d+)\.csv$", 1).cast("int")
    return lines.select(part.alias("part"), "line", *EXPORT_FIELD_NAMES)


def sink_http_delivery(
    spark: SparkSession,
    tables_dir: str,
    upload_url: str,
    folder: str | None = None,
    run_ts: dt.datetime | None = None,
    transport=None,
) -> DataFrame:
    """Write the weekly export file, post it, and return the kept delivery manifest."""
    folder = _default_folder(spark, folder, "exports")
    report = report_plans.live_connections(read_detail(spark, tables_dir), read_master(spark, tables_dir))
    result = export_report(
        spark, report, folder, run_ts or dt.datetime.now(), upload_url,
        transport=transport,
    )
    if result.manifest is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA).drop("upload_url")
    return result.manifest.drop("upload_url")


def sink_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the file-ordered text report as one CSV file and read it back."""
    folder = _default_folder(spark, folder, "csv")
    report = report_plans.live_connections(read_detail(spark, tables_dir), read_master(spark, tables_dir))
    path = write_single_csv(spark, export_lines(report, total_as_text_order()), folder, "report.csv")
    return read_back(spark, [path])


def run_stamped_names(runs: DataFrame) -> DataFrame:
    """Per scheduled run: the export file name and its path under the run's folder."""
    name = export_file_name("run_ts")
    return runs.select(
        "run_id",
        name.alias("file_name"),
        F.concat(F.regexp_replace(F.col("csv_dir"), "/+$", ""), F.lit("/"), name).alias("file_path"),
    )


def sink_run_stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-stamped file name and path for each scheduled run."""
    return run_stamped_names(read_runs(spark, tables_dir))


def sink_skip_empty(
    spark: SparkSession,
    tables_dir: str,
    upload_url: str,
    week: dt.date | str | None = None,
    folder: str | None = None,
    transport=None,
) -> DataFrame:
    """Export the report of ``week`` (default: the newest) only when it has rows."""
    folder = _default_folder(spark, folder, "exports")
    detail = read_detail(spark, tables_dir)
    w = latest_week(detail) if week is None else week
    report = report_plans.live_connections(detail, read_master(spark, tables_dir), w)
    result = export_report(
        spark, report, folder, dt.datetime.now(), upload_url, transport=transport
    )
    sent = 0 if result.manifest is None else result.manifest.count()
    return spark.createDataFrame(
        [(result.data_lines, len(result.files), sent)],
        "report_rows bigint, files_written int, requests_sent int",
    )


def export_scheduled_runs(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    transport=None,
    parallel_writes: int = 4,
) -> DataFrame:
    """Run the weekly export for every scheduled run: own time, folder and address.

    A relative ``csv_dir`` lies under ``out_root``, any other is used as given. The report is
    built and sorted once. Each distinct file path is written
    once (runs in the same second share a name and the same content); every written
    file is then posted to each of its runs' addresses in one delivery job. The
    schedule is a small control table, read to the driver to drive the writes.
    """
    out_root = _default_folder(spark, out_root, "scheduled")
    runs = read_runs(spark, tables_dir)
    named = run_stamped_names(runs).join(runs.select("run_id", "run_ts", "upload_url"), "run_id")
    schedule = named.orderBy("run_ts", "run_id").collect()
    report = materialize(
        report_plans.live_connections(read_detail(spark, tables_dir), read_master(spark, tables_dir))
    )
    n = report.count()
    written: dict[str, str] = {}
    if n > 0:
        rendered = render_lines(export_lines(report, total_as_text_order()))
        targets = {r["file_path"]: r["file_name"] for r in schedule}

        def write(path: str) -> tuple[str, str]:
            folder = path.rsplit("/", 1)[0]
            given = folder.startswith("/") or re.match(r"[a-zA-Z][\w+.-]*:", folder)
            return path, write_rendered(spark, rendered, folder if given else f"{out_root}/{folder}", targets[path])

        # Each distinct file is its own Spark job; a few are submitted at a time.
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_writes, len(targets)))) as pool:
            written = dict(pool.map(write, sorted(targets)))
        deliver_and_keep(
            spark,
            [(written[r["file_path"]], r["upload_url"]) for r in schedule],
            f"{out_root}/_manifests/{dt.datetime.now():%Y%m%d%H%M%S%f}",
            transport,
        )
    rows = [(r["run_id"], r["file_path"], n) for r in schedule]
    return spark.createDataFrame(rows, "run_id bigint, file_path string, data_lines bigint")


def export_changes_between_runs(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, transport=None, parallel_writes: int = 4
) -> DataFrame:
    """Send each scheduled run's receiver the report rows that changed since the run before.

    Each run with changes gets one file in its folder, with a leading column ``Change``, and one
    upload. Returns all changes.
    """
    out_root = _default_folder(spark, out_root, "changes")
    runs = read_runs(spark, tables_dir)
    changes = materialize(changes_between_runs(runs, read_detail(spark, tables_dir), read_master(spark, tables_dir)))
    named = run_stamped_names(runs).join(runs.select("run_id", "upload_url"), "run_id")
    schedule = named.join(changes.select("run_id").distinct(), "run_id", "left_semi").orderBy("run_id").collect()
    headers = [("change", "Change"), *EXPORT_HEADERS]

    def write(run) -> tuple[str, str]:
        folder, name = run["file_path"].rsplit("/", 1)
        given = folder.startswith("/") or re.match(r"[a-zA-Z][\w+.-]*:", folder)
        rows = changes.where(F.col("run_id") == run["run_id"]).orderBy("change", *REPORT_KEYS)
        lines = rows.select(*[as_text(c).alias(h) for c, h in headers])
        # Runs of one second share a stamp, so the run's id is part of the name.
        name = f"{name.removesuffix('.csv')}-changes-{run['run_id']}.csv"
        return write_single_csv(spark, lines, folder if given else f"{out_root}/{folder}", name), run["upload_url"]

    if schedule:
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            sent = list(pool.map(write, schedule))
        deliver_and_keep(spark, sent, f"{out_root}/_manifests/{dt.datetime.now():%Y%m%d%H%M%S%f}", transport)
    return changes


def write_weeks(
    spark: SparkSession, history: DataFrame, folder: str, name: Callable[[dt.date], str]
) -> dict[dt.date, str]:
    """Write one export file for each week of a weekly history report, in one Spark job.

    Returns the file of each week, in week order.
    """
    in_week = Window.partitionBy("weekenddate").orderBy(*total_as_text_order())
    store = Storage(spark)
    files = {}
    with store.staging(folder) as staging:
        (
            history.withColumn("_line", F.row_number().over(in_week))
            .select("weekenddate", "_line", *[as_text(c).alias(h) for c, h in EXPORT_HEADERS])
            .select("weekenddate", csv_line([h for _, h in EXPORT_HEADERS], F.col("_line") == 1))
            .write.partitionBy("weekenddate")
            .text(staging, lineSep=LINE_END)
        )
        for week_folder in store.list_folders(staging):
            week = dt.date.fromisoformat(week_folder.split("=", 1)[1])
            ((part, _),) = store.list_files(f"{staging}/{week_folder}")
            target = f"{folder.rstrip('/')}/{name(week)}"
            store.replace(f"{staging}/{week_folder}/{part}", target)
            files[week] = store.qualify(target)
    return files


def backfill_weekly_exports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild the export file of every stored week, as it reads with that week as the newest.

    All weeks come from one aggregation (the weekly history report); the write
    partitions by week, hashing each week to one task sorted into file order, so
    each non-empty week becomes exactly one file with a header. Files are named
    ``Appliveconnections-week-<yyyy-MM-dd>.csv``. Returns every data line read back.
    """
    folder = _default_folder(spark, folder, "backfill")
    history = report_plans.weekly_history(read_detail(spark, tables_dir), read_master(spark, tables_dir))
    files = list(write_weeks(spark, history, folder, lambda week: f"Appliveconnections-week-{week}.csv").values())
    if not files:
        return spark.createDataFrame(
            [], "weekenddate date, line int, " + ", ".join(f"{n} string" for n in EXPORT_FIELD_NAMES)
        )
    lines = read_export_files(spark, files)
    week = F.to_date(F.regexp_extract(F.col("file_name"), r"week-(\d{4}-\d{2}-\d{2})\.csv$", 1))
    return lines.select(week.alias("weekenddate"), "line", *EXPORT_FIELD_NAMES)


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The visible files in ``folder`` with their size and number of data lines."""
    store = Storage(spark)
    files = store.list_files(folder)
    if not files:
        return spark.createDataFrame([], "file_name string, size_bytes bigint, data_lines bigint")
    sizes = spark.createDataFrame(files, "file_name string, size_bytes bigint")
    lines = read_export_files(spark, [f"{folder.rstrip('/')}/{n}" for n, _ in files])
    counted = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    return sizes.join(counted, "file_name", "left").select(
        "file_name", "size_bytes", F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines")
    )


_TEXT_ORDER = (
    "CAST(total AS VARCHAR) ASC NULLS FIRST, applicationname ASC NULLS FIRST, "
    "masterappidshort ASC NULLS FIRST, apptoken ASC NULLS FIRST"
)
_NUMERIC_ORDER = (
    "total ASC NULLS FIRST, applicationname ASC NULLS FIRST, "
    "masterappidshort ASC NULLS FIRST, apptoken ASC NULLS FIRST"
)
_FIELDS = """applicationname AS application_name, masterappidshort AS appid,
       apptoken AS application_token, CAST(total AS VARCHAR) AS total,
       CAST(qbosub AS VARCHAR) AS qbo_sub, CAST(qbofree AS VARCHAR) AS qbo_free,
       CAST(qbotrial AS VARCHAR) AS qbo_trial"""

# Equivalent SQL: the export file's data lines in file order (Total as text).
EXPORT_LINES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_TEXT_ORDER}) AS INTEGER) AS line, {_FIELDS}
FROM ({report_plans.LIVE_CONNECTIONS_SQL})
"""

# Equivalent SQL: the export file's data lines ordered by Total as a number.
EXPORT_LINES_NUMERIC_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_NUMERIC_ORDER}) AS INTEGER) AS line, {_FIELDS}
FROM ({report_plans.LIVE_CONNECTIONS_SQL})
"""

# Equivalent SQL: the export cut into parts of 20 lines.
EXPORT_PARTS_SQL = f"""
SELECT CAST((line - 1) // 20 + 1 AS INTEGER) AS part, CAST((line - 1) % 20 + 1 AS INTEGER) AS line,
       application_name, appid, application_token, total, qbo_sub, qbo_free, qbo_trial
FROM ({EXPORT_LINES_SQL})
"""

# Equivalent SQL: the run-stamped name and path of each scheduled run.
RUN_STAMPED_NAMES_SQL = """
SELECT run_id, 'Appliveconnections-' || strftime(run_ts, '%d-%m-%Y-%H-%M-%S') || '.csv' AS file_name,
       rtrim(csv_dir, '/') || '/Appliveconnections-' || strftime(run_ts, '%d-%m-%Y-%H-%M-%S') || '.csv' AS file_path
FROM export_runs
"""

# Equivalent SQL: each scheduled run's file path and its number of data lines.
SCHEDULED_RUNS_SQL = f"""
SELECT run_id, file_path, (SELECT COUNT(*) FROM ({report_plans.LIVE_CONNECTIONS_SQL})) AS data_lines
FROM ({RUN_STAMPED_NAMES_SQL})
"""

# Equivalent SQL: the newest week's report written only when it has rows.
SKIP_EMPTY_SQL = f"""
SELECT COUNT(*) AS report_rows, CAST(CASE WHEN COUNT(*) > 0 THEN 1 ELSE 0 END AS INTEGER) AS files_written,
       CAST(CASE WHEN COUNT(*) > 0 THEN 1 ELSE 0 END AS INTEGER) AS requests_sent
FROM ({report_plans.LIVE_CONNECTIONS_SQL})
"""

# Equivalent SQL: every week's export lines, each week as if it were the newest.
BACKFILL_LINES_SQL = """
WITH r AS (
  SELECT d.weekenddate, d.applicationname, d.masterappidshort, m.apptoken,
         CAST(SUM(d.current_flag) AS BIGINT) AS total,
         CAST(SUM(CASE WHEN d.sub_type = 'QBO Sub' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbosub,
         CAST(SUM(CASE WHEN d.sub_type = 'QBO Free' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbofree,
         CAST(SUM(CASE WHEN d.sub_type = 'QBO Trial' THEN d.current_flag ELSE 0 END) AS BIGINT) AS qbotrial
  FROM app_conn_detail d JOIN app_master m ON d.masterappid = m.masterappid
  WHERE d.sub_type IN ('QBO Sub', 'QBO Free', 'QBO Trial') AND d.weekenddate IS NOT NULL
  GROUP BY d.weekenddate, d.applicationname, d.masterappidshort, m.apptoken)
SELECT weekenddate,
       CAST(ROW_NUMBER() OVER (PARTITION BY weekenddate ORDER BY CAST(total AS VARCHAR) ASC NULLS FIRST,
            applicationname ASC NULLS FIRST, masterappidshort ASC NULLS FIRST,
            apptoken ASC NULLS FIRST) AS INTEGER) AS line,
       applicationname AS application_name, masterappidshort AS appid,
       apptoken AS application_token, CAST(total AS VARCHAR) AS total,
       CAST(qbosub AS VARCHAR) AS qbo_sub, CAST(qbofree AS VARCHAR) AS qbo_free,
       CAST(qbotrial AS VARCHAR) AS qbo_trial
FROM r
"""


def store_detail_by_week(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the detail into a week-partitioned table ; a reload replaces the same weeks.

    Returns the stored rows per week, read back from the table.
    """
    table_dir = table_dir or fresh_dir(spark, "detail_by_week")
    store_by_week(read_detail(spark, tables_dir), table_dir)
    return rows_per_week(read_by_week(spark, table_dir))


# Equivalent SQL: detail rows per week, NULL week included.
ROWS_PER_WEEK_SQL = "SELECT weekenddate, COUNT(*) AS n_rows FROM app_conn_detail GROUP BY weekenddate"
