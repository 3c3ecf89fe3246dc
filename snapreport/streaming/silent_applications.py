"""Alerts for applications that stop reporting, and for their return, from the detail stream.

An application is silent once four weeks have passed without a row of it. Whether they have
passed depends on the newest week of the whole table, and a late row may still fill a gap
months later, so no watermark or timer of a single application can decide it. The state is
therefore one row for each application with the weeks it reported, at most one date a week.
Each micro-batch is reduced to the weeks it brings, merged into that table, and every
application is judged again by the newest week.

What changed since the batch before is written as alerts: ``silent`` when a silence is first
seen, ``resumed`` when its end becomes known or moves, ``withdrawn`` when a late row fills it.
Alerts follow from the stored state and the batch alone. A batch replayed after a crash
starts from the state before it and writes the same alerts again, of which readers take one
copy, so none is lost or repeated.

Rows without a week are ignored. Rows without an application id only move the newest week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapreport.streaming.tier_totals import detail_stream
from snapreport.streaming.versions import committed_versions, read_latest, start_stream, write_version

SILENT_AFTER_DAYS = 28

_SILENCE = [T.StructField("last_week", T.DateType()), T.StructField("resumed_week", T.DateType())]
_SILENCES = T.ArrayType(T.StructType(_SILENCE))
_ID = T.StructField("masterappid", T.LongType())

STATE_SCHEMA = T.StructType(
    [_ID, T.StructField("weeks", T.ArrayType(T.DateType())), T.StructField("silences", _SILENCES)]
)
SILENCE_SCHEMA = T.StructType([_ID, *_SILENCE])
ALERT_SCHEMA = T.StructType([_ID, *_SILENCE, T.StructField("event", T.StringType())])

SILENT_APPLICATIONS_SQL = """
WITH reported AS (
    SELECT DISTINCT masterappid, weekenddate FROM app_conn_detail
    WHERE masterappid IS NOT NULL AND weekenddate IS NOT NULL
), following AS (
    SELECT masterappid, weekenddate AS last_week,
           lead(weekenddate) OVER (PARTITION BY masterappid ORDER BY weekenddate) AS resumed_week
    FROM reported
)
SELECT masterappid, last_week, resumed_week FROM following
WHERE CASE WHEN resumed_week IS NULL
           THEN date_diff('day', last_week, (SELECT max(weekenddate) FROM app_conn_detail)) >= 28
           ELSE date_diff('day', last_week, resumed_week) > 28 END
"""


def merge_weeks(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The weeks each application reported so far, ascending, and its silences known before."""
    pairs = rows.where(F.col("weekenddate").isNotNull()).select("masterappid", "weekenddate").distinct()
    every = pairs.groupBy("masterappid").agg(F.collect_set("weekenddate").alias("weeks"))
    every = every.withColumn("silences", F.lit(None).cast(_SILENCES))
    if stored is not None:
        every = stored.unionByName(every)
    return every.groupBy("masterappid").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("weeks")))).alias("weeks"),
        F.coalesce(F.first("silences", ignorenulls=True), F.array().cast(_SILENCES)).alias("known"),
    )


def silences(weeks: Column, newest: dt.date, after_days: int = SILENT_AFTER_DAYS) -> Column:
    """Gaps of more than ``after_days`` between reported weeks, and one still open at ``newest``."""
    gaps = F.transform(
        weeks, lambda week, i: F.struct(week.alias("last_week"), F.get(weeks, i + 1).alias("resumed_week"))
    )

    def is_silence(gap: Column) -> Column:
        last, resumed = gap["last_week"], gap["resumed_week"]
        still_open = F.datediff(F.lit(newest), last) >= after_days
        return F.when(resumed.isNull(), still_open).otherwise(F.datediff(resumed, last) > after_days)

    return F.filter(gaps, is_silence)


def new_alerts(judged: DataFrame) -> DataFrame:
    """What differs between ``known`` and ``silences``, one row for each alert."""
    known, now = F.col("known"), F.col("silences")

    def alert(gap: Column, event: Column) -> Column:
        return F.struct(gap["last_week"].alias("last_week"), gap["resumed_week"].alias("resumed_week"), event.alias("event"))

    changed = F.transform(
        F.array_except(now, known),
        lambda gap: alert(
            gap, F.when(F.array_contains(known["last_week"], gap["last_week"]), "resumed").otherwise("silent")
        ),
    )
    filled = F.transform(
        F.filter(known, lambda gap: ~F.array_contains(now["last_week"], gap["last_week"])),
        lambda gap: alert(gap, F.lit("withdrawn")),
    )
    return judged.select("masterappid", F.inline(F.concat(changed, filled)))


def run_silent_applications(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    after_days: int = SILENT_AFTER_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    weeks_dir, alerts_dir = _folders(state_dir)

    def publish(rows: DataFrame, batch_id: int) -> None:
        merged = merge_weeks(read_latest(spark, weeks_dir, STATE_SCHEMA, before=batch_id), rows).persist()
        try:
            newest = merged.agg(F.max(F.array_max("weeks"))).first()[0]
            if newest is None:
                return
            found = F.when(F.col("masterappid").isNotNull(), silences(F.col("weeks"), newest, after_days))
            judged = merged.withColumn("silences", F.coalesce(found, F.array().cast(_SILENCES)))
            # The state goes last: it marks the batch as done for the batches after it.
            write_version(new_alerts(judged), alerts_dir, batch_id)
            write_version(judged.select(*STATE_SCHEMA.fieldNames()), weeks_dir, batch_id)
        finally:
            merged.unpersist()

    writer = (
        detail_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_stream(spark, writer)


def read_silences(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every silence as known now: the last week before it and the week that ended it, if any."""
    state = read_latest(spark, _folders(state_dir)[0], STATE_SCHEMA)
    if state is None:
        return spark.createDataFrame([], SILENCE_SCHEMA)
    return state.select("masterappid", F.inline("silences"))


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert raised so far, each once."""
    versions = list(committed_versions(spark, _folders(state_dir)[1]).values())
    if not versions:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(*versions)


def _folders(state_dir: str) -> tuple[str, str]:
    root = state_dir.rstrip("/")
    return f"{root}/weeks", f"{root}/alerts"
