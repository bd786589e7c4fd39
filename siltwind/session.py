"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicate rows compress well, so a skewed partition can be slow even at a small byte size.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A small shuffle can still write many files, so keep it parallelized across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Use Kryo because MLlib shuffles one object per tree node.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("siltwind").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently[T](
    spark: SparkSession,
    funcs: Collection[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run ``funcs`` in threads that inherit the caller's job group and scratch scope."""
    targets = [inheritable_thread_target(spark)(func) for func in funcs]
    with ThreadPoolExecutor(max_workers or max(len(funcs), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
