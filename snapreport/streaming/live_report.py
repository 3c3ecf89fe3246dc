"""The live-connections report kept current from the detail stream.

The stream is aggregated per (week, application id, name, short id) in the state
store: report-tier rows add to the totals; other rows and rows without an id fold
into one uncounted group per week, kept only so the newest week is the newest over
all rows. A watermark six days behind the newest week (weeks are seven days apart)
drops rows of older weeks, which cannot change the report, and evicts their state;
late rows of the newest week are still counted.

Each micro-batch receives the groups it changed, with their complete running sums,
merges them into the stored groups of the newest week (a changed group replaces its
old row), and writes the merged groups and the report joined with the fixed master
table as new versions. A replayed batch starts again from the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapreport.functions.tiers import is_report_tier, tier_measure
from snapreport.operators.join import join_dimension, master_tokens
from snapreport.schema import REPORT_COLUMNS, REPORT_KEYS, REPORT_TIERS
from snapreport.streaming.tier_totals import detail_stream
from snapreport.streaming.versions import read_latest, start_stream, write_version

GROUP_KEYS = ["weekenddate", "counted", "masterappid", "applicationname", "masterappidshort"]
_TIER_COLS = list(REPORT_TIERS.values())

GROUP_SCHEMA = T.StructType(
    [
        T.StructField("weekenddate", T.DateType()),
        T.StructField("counted", T.BooleanType()),
        T.StructField("masterappid", T.LongType()),
        T.StructField("applicationname", T.StringType()),
        T.StructField("masterappidshort", T.StringType()),
        T.StructField("total", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in _TIER_COLS],
    ]
)

REPORT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in REPORT_KEYS]
    + [T.StructField(c, T.LongType()) for c in ["total", *_TIER_COLS]]
)


def stream_groups(stream: DataFrame) -> DataFrame:
    """Running per-group sums of the detail stream (see the module docstring)."""
    counted = is_report_tier() & F.col("masterappid").isNotNull()
    keyed = stream.where(F.col("weekenddate").isNotNull()).select(
        F.col("weekenddate").cast("timestamp").alias("week_ts"),
        "weekenddate",
        counted.alias("counted"),
        *[F.when(counted, F.col(c)).alias(c) for c in ["masterappid", "applicationname", "masterappidshort"]],
        F.when(counted, F.col("current_flag")).alias("total"),
        *[F.when(counted, tier_measure(t)).alias(c) for t, c in REPORT_TIERS.items()],
    )
    return (
        keyed.withWatermark("week_ts", "6 days")
        .groupBy("week_ts", *GROUP_KEYS)
        .agg(*[F.sum(c).alias(c) for c in ["total", *_TIER_COLS]])
        .drop("week_ts")
    )


def merge_groups(stored: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Stored groups with changed ones replaced, limited to the newest week of either."""
    if stored is not None:
        same = [stored[k].eqNullSafe(changed[k]) for k in GROUP_KEYS]
        changed = stored.join(changed, same, "left_anti").unionByName(changed)
    newest = changed.agg(F.max("weekenddate")).first()[0]
    return changed.where(F.col("weekenddate") == F.lit(newest))


def report_from_groups(groups: DataFrame, master: DataFrame) -> DataFrame:
    """The report of the stored week: counted groups joined to master and regrouped."""
    paired = join_dimension(groups.where(F.col("counted")), master_tokens(master))
    return paired.groupBy(*REPORT_KEYS).agg(
        *[F.sum(c).alias(c) for c in ["total", *_TIER_COLS]]
    ).select(*REPORT_COLUMNS)


def run_live_connections(
    spark: SparkSession,
    source_dir: str,
    master: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start (or resume) the stream keeping ``<state_dir>/report`` current.

    ``state_partitions`` (default: the session's
    shuffle partitions) splits the state store, which holds about one entry per
    application of the newest one or two weeks.
    """
    groups_dir = f"{state_dir.rstrip('/')}/groups"
    report_dir = f"{state_dir.rstrip('/')}/report"

    def publish(changed: DataFrame, batch_id: int) -> None:
        # The batch is used by several actions below; keep it instead of re-running
        # the stateful step for each of them.
        changed = changed.select(*GROUP_SCHEMA.fieldNames()).persist()
        try:
            stored = read_latest(spark, groups_dir, GROUP_SCHEMA, before=batch_id)
            if stored is None and changed.isEmpty():
                return
            write_version(merge_groups(stored, changed), groups_dir, batch_id)
        finally:
            changed.unpersist()
        groups = read_latest(spark, groups_dir, GROUP_SCHEMA)
        write_version(report_from_groups(groups, master), report_dir, batch_id)

    writer = (
        stream_groups(detail_stream(spark, source_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_stream(spark, writer, state_partitions)


def read_live_connections(spark: SparkSession, state_dir: str) -> DataFrame:
    df = read_latest(spark, f"{state_dir.rstrip('/')}/report", REPORT_SCHEMA)
    return df if df is not None else spark.createDataFrame([], REPORT_SCHEMA)
