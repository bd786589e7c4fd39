"""Separate valid rows from rejected rows.

Every parser returns both in one DataFrame, so each feed is parsed only once. ``reason`` is null
for valid rows. For rejected rows it identifies the error, and ``content`` holds the invalid text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the rejection columns."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "content")


def to_quarantine_rows(
    parsed_df: DataFrame, origin_columns: tuple[str, str]
) -> DataFrame:
    """Format rejected rows for quarantine. ``origin_columns`` is (payload id, position in payload)."""
    id_column, position_column = origin_columns
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "station_id",
        F.col(id_column).alias("origin_id"),
        F.col(position_column).cast("bigint").alias("origin_row"),
        "reason",
        "content",
    )
