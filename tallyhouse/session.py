"""Spark session configuration and shared storage for intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Required for correct results: when a JSON object has duplicate keys, the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Applied unless already set on the session. They make AQE split skewed join partitions more aggressively, even at
# the cost of an extra shuffle, and prefer a shuffled hash join to a sort-merge join when one side has small partitions.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each Arrow batch sent to Python has several off-heap copies, so batches of long strings must stay small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

# Used for sessions that the library starts itself.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 250_000

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply required and default settings to an existing session. The library's readers call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder; on a cluster that folder would be lost with its machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for a run with no explicit output location."""
    return f"{get_shared_folder(spark)}/tallyhouse/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Unlike ``materialize``, this allows column pruning on wide rows."""
    spark = rows.sparkSession
    folder = new_run_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores only if it has too few partitions. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def coalesce_by_row_count(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce to a partition count sized for at most ``max_rows`` rows, but not below the default parallelism."""
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism, max_rows // ROWS_PER_TASK
        )
    )


def materialize_and_coalesce(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and coalesce by row count. Use for narrow results that may be far smaller than their source."""
    checkpointed = materialize(rows)
    return coalesce_by_row_count(checkpointed, checkpointed.count())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that one step's small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
