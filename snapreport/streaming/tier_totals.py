"""Per-week, per-tier row and live counts maintained from the detail stream.

A stateful streaming aggregation keyed by (weekenddate, sub_type) holds the running
counts in the checkpointed state store, so rows count in the week they carry however
late they arrive and a restart resumes from the last committed batch. The state has
one entry per week and tier value, a few hundred a year, so no watermark bounds it
and no row is ever dropped as late. Each batch writes the complete table as a new
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapreport.schema import DETAIL_SCHEMA
from snapreport.streaming.versions import read_latest, start_stream, write_version

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("weekenddate", T.DateType()),
        T.StructField("sub_type", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("live", T.LongType()),
    ]
)


def detail_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New detail files arriving in ``source_dir``, read with the declared schema."""
    reader = spark.readStream.schema(DETAIL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_weekly_tier_totals(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up.

    ``state_partitions`` (default: the session's shuffle partitions) splits the state
    store; the state is one entry per week and tier, so a few partitions suffice.
    """
    counts = detail_stream(spark, source_dir, max_files_per_trigger).groupBy("weekenddate", "sub_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("current_flag").alias("live")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, result_dir, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_stream(spark, writer, state_partitions)


def read_weekly_tier_totals(spark: SparkSession, result_dir: str) -> DataFrame:
    df = read_latest(spark, result_dir, RESULT_SCHEMA)
    return df if df is not None else spark.createDataFrame([], RESULT_SCHEMA)
