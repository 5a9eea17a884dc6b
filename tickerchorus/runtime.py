"""Helpers for Spark sessions, the shared working folder, checkpointing, partitioning and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The next three settings reduce query planning and codegen compilation time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    The library also works with any existing session, as these settings do not affect results.
    """
    builder = SparkSession.builder.appName("tickerchorus").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tickerchorus-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint.

    Truncates lineage in branching or iterative plans, so that reusing the result or losing an executor
    does not trigger recomputation from the raw text.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def rebalance_if_skewed(
    rows: DataFrame, like: DataFrame | None = None, loads: DataFrame | None = None
) -> DataFrame:
    """Repartition a file scan if it has too few partitions or one exceeds twice the average load per core.

    Spark splits files by size, which works poorly for small inputs, large gzip files and especially heavily
    duplicated data, which is highly compressible. Balanced input is returned unchanged. For a stream,
    skew is measured on ``like``, a batch scan of the same files.

    ``loads`` is a single row with the maximum partition load and the total load. It defaults to row counts, which
    read no columns and so cost little more than opening the files, but only for Parquet.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    partition_ids_df = (rows if like is None else like).select(
        F.spark_partition_id().alias("split")
    )
    num_partitions = partition_ids_df.rdd.getNumPartitions()
    if 2 * num_partitions > parallelism:
        if loads is None:
            loads = (
                partition_ids_df.groupBy("split")
                .count()
                .agg(F.max("count"), F.sum("count"))
            )
        max_load, total_load = loads.first()
        if not total_load or max_load * parallelism <= 2 * total_load:
            return rows
    return rows.repartition(max(parallelism, num_partitions))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` using the full shuffle partition count, for small inputs that fan out downstream."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
