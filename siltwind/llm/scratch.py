"""Materialize the intermediate results of a long computation in the shared checkpoint directory."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from siltwind.storage.scratch import materialize, scratch_scope

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a scratch table and read them back, with shuffle file cleanup enabled.

    Later steps recover from the table, so executors keep only one step's shuffle files at a time.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, name)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize_result(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, compute(), name)
