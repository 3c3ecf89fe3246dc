"""Versioned result tables written by streaming micro-batches.

Each micro-batch writes a complete new version ``<folder>/batch=<id>-<attempt>``,
where each attempt gets a folder of its own. A replayed batch (after a restart)
writes the same content again under a new attempt, so output is exactly once in
effect; readers take the newest committed version (one with ``_SUCCESS``), so they
never see a half-written table, and nothing written earlier is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapreport.sinks.storage import Storage


def write_version(df: DataFrame, folder: str, batch_id: int, partition: str | None = None) -> str:
    path = f"{folder.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path, partitionBy=partition)
    return path


def committed_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """One committed version folder for each batch; a replayed batch counts once."""
    found = {}
    for marker in Storage(spark).glob_files(f"{folder.rstrip('/')}/batch=*/_SUCCESS"):
        version = marker.rsplit("/", 1)[0]
        found[int(version.rsplit("batch=", 1)[1].split("-", 1)[0])] = version
    return found


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest committed version folder, optionally only those older than ``before``."""
    store = Storage(spark)
    found = []
    for marker in store.glob_files(f"{folder.rstrip('/')}/batch=*/_SUCCESS"):
        version = marker.rsplit("/", 2)[-2]
        n = int(version.split("=", 1)[1].split("-", 1)[0])
        if before is None or n < before:
            found.append((n, marker.rsplit("/", 1)[0]))
    return max(found)[1] if found else None


def read_latest(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    path = latest_version(spark, folder, before)
    return None if path is None else spark.read.schema(schema).parquet(path)


def start_stream(spark: SparkSession, writer, state_partitions: int | None = None):
    """Start a streaming write; ``state_partitions`` sets its state store partitions.

    A query takes a copy of the session's settings when it starts, and the number of
    state partitions is fixed by its checkpoint from the first run on, so the setting
    is applied only while starting.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, old)
