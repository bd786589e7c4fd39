"""Import an existing readings table, either as is or deduplicated."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.operators.readings import (
    duplicate_report,
    flag_duplicates,
    with_lineage,
    without_nan,
)
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import materialize


def import_readings(
    lake: Lake, stored: DataFrame, in_time_order: bool = False
) -> DataFrame:
    """Overwrite the lake's readings table with a copy of ``stored`` that jobs can append to."""
    table = replace(lake.readings, in_time_order=in_time_order)
    return table.replace(with_lineage(without_nan(stored), "stored", "reading_id"))


def repair_readings(lake: Lake, stored: DataFrame) -> DataFrame:
    """Import readings deduplicated by station and timestamp, and store removed rows separately.

    Returns row counts and rainfall before and after deduplication for each affected day.
    """
    flagged = materialize(flag_duplicates(stored), "double-loads")
    import_readings(lake, flagged.filter(~F.col("removed")), in_time_order=True)
    lake.removed_readings.replace(
        with_lineage(flagged.filter("removed"), "stored", "reading_id")
    )
    return duplicate_report(flagged)
