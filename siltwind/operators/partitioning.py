"""Partitioning utilities for balancing work across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from siltwind.storage import files

# Approximate input split size for large files, matching the typical Parquet row group size.
SPLIT_BYTES = 128 << 20


def task_count(
    spark: SparkSession, n_rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Return a task count of one per core, adjusted to avoid undersized or oversized tasks."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_task_rows)
    )
    return max(1, parallelism, math.ceil(n_rows / max_task_rows))


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too few and too small to use them all.

    Intended for CPU-heavy parsing or scoring, where even a few megabytes are expensive to process.
    DataFrames that already have enough input splits, or are not file-backed, are left unchanged.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(paths) < cores
        and sum(files.size(spark, p) for p in paths) <= cores * SPLIT_BYTES
    ):
        return df.repartition(cores)
    return df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to optimize skewed joins.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which is not true of a table just aggregated by the join keys. Adding the key hash
    to the join forces a separate shuffle. Spark still broadcasts a side that is small at runtime.
    """
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition and group by ``keys`` for compute-heavy operations on small data.

    An explicit partition count prevents AQE from coalescing the small partitions into one task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return df.repartition(n_tasks, *keys).groupBy(*keys)
