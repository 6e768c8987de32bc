"""Cluster utilities for all jobs: shared scratch space, reliable checkpoints and concurrent job submission."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.tallyfit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SEED = 17

_log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`temporary_path` and log it so the output can be inspected."""
    path = temporary_path(spark, prefix)
    _log.info("%s: %s", prefix, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and order.

    Checkpointing truncates lineage and survives executor loss, so random or position-dependent
    columns are never recomputed with different values.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def count_partitions(rows: DataFrame) -> int:
    """Return the partition count of a stored or materialized DataFrame without triggering a job."""
    return rows.rdd.getNumPartitions()


def count_cores(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently, taken from its default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a model or dictionary that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Submit Spark jobs for independent items concurrently; the first failure cancels those not yet started."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
