"""Session setup and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Shuffle partitions should be sized to the data
# (about 128-256 MB of shuffle output per partition); adaptive execution coalesces
# small partitions and splits skewed join partitions at runtime.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "snapreport",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job scratch output.

    It is ``spark.checkpoint.dir`` as the cluster configures it (or the folder already
    given to ``setCheckpointDir``). Only a local session without either gets a fresh
    private folder, which is then also set as the checkpoint folder; a cluster session
    without one is an error, because a machine-local folder is not visible to the
    executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="snapreport-")
        sc.setCheckpointDir(f"{root}/checkpoints")
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


#: Rows of a file, where :func:`materialize` knows how many there can be.
ROWS_A_FILE = 100_000


def materialize(df, at_most: int | None = None):
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it from there.

    Used where one result feeds several actions or branches, so the plan below it
    runs once and a lost executor re-reads the checkpoint instead of recomputing.

    ``at_most`` tells how many rows ``df`` and its last step can have. A small result then goes to
    few files, one for each core at least: on a local file system Hadoop starts up to four
    processes for every file, each of which briefly shares the executor's memory.
    """
    spark = df.sparkSession
    if at_most is not None:
        df = df.coalesce(max(spark.sparkContext.defaultParallelism, -(-at_most // ROWS_A_FILE)))
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return df.checkpoint(eager=True)
