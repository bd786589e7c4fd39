"""Atomically replace tables and models using versioned directories.

Each replacement is written to a new ``version=N`` directory and committed by its success marker.
Readers use the highest committed version. Expiring older versions is the owner's responsibility.
"""

from pyspark.sql import SparkSession

from siltwind.storage import files


def get_latest_version_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the latest committed version's path, raising ``MissingInputError`` if there is none."""
    committed_versions = files.list_partition_numbers(
        spark, path, "version", finished=True
    )
    if not committed_versions:
        raise files.MissingInputError(f"no completely written {description} at {path}")
    return f"{path}/version={committed_versions[-1]}"


def get_next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next version's path, skipping any versions left by failed writes."""
    existing_versions = files.list_partition_numbers(
        spark, path, "version", finished=False
    )
    return f"{path}/version={max(existing_versions, default=-1) + 1}"
