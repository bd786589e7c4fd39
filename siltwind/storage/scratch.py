"""Scratch space in the cluster's shared checkpoint directory."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from siltwind.storage import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_written_in_scope: ContextVar[list[str]] = ContextVar("written_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    its executors share no disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="siltwind-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/siltwind/{app_id}/{name}-{uuid4().hex[:12]}"


def scoped_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a ``new_scratch_path`` that the enclosing ``scratch_scope``, if any, will delete."""
    path = new_scratch_path(spark, name)
    _written_in_scope.get([]).append(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Later steps can rescan it with column pruning, and executor loss triggers no recomputation.
    """
    spark = df.sparkSession
    path = scoped_scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables created within this scope."""
    scratch_paths: list[str] = []
    token = _written_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)
