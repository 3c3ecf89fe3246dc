"""An export file for every week that arrives in the detail stream, kept complete.

Each micro-batch is stored by week. For every week it touches, the report over all rows
stored so far is written under the week's own file name and uploaded, so a batch may bring
many weeks, and rows that arrive later replace the week's file with a complete one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapreport.functions.stamps import export_file_name_for, export_time
from snapreport.jobs.exports import write_weeks
from snapreport.plans.report import weekly_history
from snapreport.schema import DETAIL_SCHEMA
from snapreport.session import materialize
from snapreport.sinks.delivery import deliver_and_keep
from snapreport.streaming.tier_totals import detail_stream
from snapreport.streaming.versions import committed_versions, start_stream, write_version

EXPORT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("weekenddate", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("data_lines", T.LongType()),
    ]
)


def run_export_each_new_week(
    spark: SparkSession,
    source_dir: str,
    master: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    out_folder: str,
    upload_url: str,
    transport=None,
    run_time: Callable[[dt.date], dt.datetime] | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """Start (or resume) the stream that exports each week, in week order, whenever its rows change.

    ``run_time(week)`` names a week's file; by default the time of its first export, and at
    least a second after every other name. A name that already belongs to another week is refused. A week without report rows gets no file. Each export is logged
    under ``<state_dir>/exports``.
    """
    detail_dir, log_dir = f"{state_dir.rstrip('/')}/detail", f"{state_dir.rstrip('/')}/exports"

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("weekenddate").isNotNull()).hint("rebalance", "weekenddate")
        version = write_version(arrived.select(*DETAIL_SCHEMA.fieldNames()), detail_dir, batch_id, "weekenddate")
        versions = {n: path for n, path in committed_versions(spark, detail_dir).items() if n < batch_id}
        schema = T.StructType([*DETAIL_SCHEMA.fields, T.StructField("batch", T.StringType())])
        stored = spark.read.schema(schema).option("basePath", detail_dir).parquet(*versions.values(), version)
        changed = spark.read.schema(schema).option("basePath", detail_dir).parquet(version)
        weeks = sorted(r[0] for r in changed.select("weekenddate").distinct().collect())
        if not weeks:
            return
        history = materialize(weekly_history(stored.where(F.col("weekenddate").isin(weeks)), master))
        lines = {r["weekenddate"]: r["count"] for r in history.groupBy("weekenddate").count().collect()}
        known = {r["weekenddate"]: r["file_name"] for r in read_export_log(spark, state_dir).collect()}
        names = name_weeks([w for w in weeks if w in lines], known, dt.datetime.now(), run_time)
        files = write_weeks(spark, history, out_folder, names.__getitem__)
        deliver_and_keep(
            spark, [(f, upload_url) for f in files.values()], f"{out_folder.rstrip('/')}/_manifests/batches", transport
        )
        log = [(batch_id, week, names.get(week), lines.get(week, 0)) for week in weeks]
        write_version(spark.createDataFrame(log, EXPORT_LOG_SCHEMA), log_dir, batch_id)

    writer = (
        detail_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return start_stream(spark, writer, state_partitions)


def name_weeks(
    weeks: list[dt.date],
    known: dict[dt.date, str | None],
    now: dt.datetime,
    run_time: Callable[[dt.date], dt.datetime] | None = None,
) -> dict[dt.date, str]:
    """The file name of each week: the one it already has, or a new one that no other week has.

    New names follow each other by a second, from ``now`` or after the latest name given so far.
    """
    taken = {name: week for week, name in known.items() if name}
    start = max([now, *(export_time(name) + dt.timedelta(seconds=1) for name in taken)])
    names = {}
    for week in weeks:
        name = known.get(week)
        if not name:
            name = export_file_name_for(run_time(week) if run_time else start)
            start += dt.timedelta(seconds=1)
        if taken.setdefault(name, week) != week:
            raise ValueError(f"{name} already holds the week {taken[name]}, so {week} needs another run time")
        names[week] = name
    return names


def read_export_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every export made by :func:`run_export_each_new_week`: one row per batch and week."""
    versions = committed_versions(spark, f"{state_dir.rstrip('/')}/exports")
    if not versions:
        return spark.createDataFrame([], EXPORT_LOG_SCHEMA)
    return spark.read.schema(EXPORT_LOG_SCHEMA).parquet(*versions.values())
