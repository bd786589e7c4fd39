"""Ingest streams of raw responses from the station and laboratory services.

Responses can arrive arbitrarily late and must still be applied, so no watermark could expire state.
State lives in durable tables instead: each row records its source delivery, and each micro-batch
is merged with the stored rows that share its keys.
"""

from pyspark.sql import DataFrame, SparkSession

from siltwind import schemas
from siltwind.defaults import AIR_MATRIX, PM10_PARAMETER
from siltwind.operators.daily import daily_totals, with_day
from siltwind.operators.partitioning import join_lookup
from siltwind.operators.polling import as_stored, first_versions
from siltwind.operators.readings import reading_days
from siltwind.operators.samples import current_versions, filter_measured
from siltwind.schemas import STATION_DAY_KEYS, STATION_TIME_KEYS
from siltwind.sources import lab_replies, station_replies
from siltwind.sources.rejects import to_quarantine_rows, usable
from siltwind.storage.batches import PARTITION_BY_DAY, BatchTable, KeyedTable
from siltwind.storage.lake import station_day_keyed_table, sample_keyed_table
from siltwind.storage.scratch import materialize
from siltwind.streaming.runs import StreamRun, start


class StationFeedTables:
    """Readings, daily totals and quarantine tables for the station feed."""

    def __init__(
        self, spark: SparkSession, folder: str, quarantine: str = "quarantine"
    ):
        self.readings = KeyedTable(
            spark,
            f"{folder}/readings",
            schemas.DELIVERED_READINGS,
            STATION_TIME_KEYS,
            PARTITION_BY_DAY,
        )
        self.daily = station_day_keyed_table(
            spark, f"{folder}/daily", schemas.DAILY_TOTALS
        )
        self.quarantine = BatchTable(spark, f"{folder}/{quarantine}", schemas.REJECTS)

    def merge_readings(self, replies: DataFrame, batch_id: int) -> DataFrame:
        """Parse and upsert the readings, and return the current version of each."""
        parsed_df = materialize(
            station_replies.parse_readings(replies), "station-replies"
        )
        self.quarantine.write(
            batch_id, to_quarantine_rows(parsed_df, station_replies.ORIGIN)
        )
        return self.readings.merge(
            batch_id, first_versions(as_stored(usable(parsed_df))), first_versions
        )

    def merge_days(self, replies: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the readings, then recompute and return the totals for the affected days.

        Totals cannot be updated incrementally: a late-arriving earlier version replaces the stored
        reading, and the old value cannot be retracted from a maximum.
        """
        updated_df = self.merge_readings(replies, batch_id)
        candidates_df = with_day(self.readings.read_near(updated_df))
        affected_df = join_lookup(
            candidates_df, reading_days(updated_df), STATION_DAY_KEYS, "left_semi"
        )
        return self.daily.write(batch_id, daily_totals(affected_df))


class LabFeedTables:
    """Results and quarantine tables for the laboratory feed."""

    def __init__(
        self, spark: SparkSession, folder: str, quarantine: str = "quarantine"
    ):
        self.results = sample_keyed_table(
            spark, f"{folder}/results", schemas.DELIVERED_RESULTS
        )
        self.quarantine = BatchTable(spark, f"{folder}/{quarantine}", schemas.REJECTS)

    def merge_results(self, replies: DataFrame, batch_id: int) -> DataFrame:
        """Parse and upsert the results, flagged or not, and return the current version of each."""
        parsed_df = materialize(lab_replies.parse_results(replies), "lab-results")
        self.quarantine.write(
            batch_id, to_quarantine_rows(parsed_df, lab_replies.ORIGIN)
        )
        return self.results.merge(
            batch_id, current_versions(usable(parsed_df)), current_versions
        )


def ingest_readings(
    replies: DataFrame, folder: str, every: str | None = None
) -> StreamRun:
    """Deduplicate readings by station and timestamp, keeping the first delivered version.

    Outputs: ``readings`` and ``quarantine``.
    """
    tables = StationFeedTables(replies.sparkSession, folder)
    outputs = {"readings": tables.readings.read, "quarantine": tables.quarantine.read}
    return start(replies, tables.merge_readings, folder, every, **outputs)


def replies_to_daily(
    replies: DataFrame, folder: str, every: str | None = None
) -> StreamRun:
    """Maintain daily weather aggregates, deduplicating readings across overlapping responses.

    Outputs: ``daily``, ``readings`` and ``quarantine``.
    """
    tables = StationFeedTables(replies.sparkSession, folder)
    outputs = {"readings": tables.readings.read, "quarantine": tables.quarantine.read}
    return start(
        replies, tables.merge_days, folder, every, daily=tables.daily.read, **outputs
    )


def ingest_lab_results(
    replies: DataFrame,
    folder: str,
    every: str | None = None,
    matrix: int = AIR_MATRIX,
    parameter: int = PM10_PARAMETER,
) -> StreamRun:
    """Upsert laboratory results, including late arrivals and corrections.

    A result flagged by a correction is excluded from ``samples`` but remains stored, so that a
    late-arriving older version cannot restore it. Outputs: ``samples`` and ``quarantine``.
    """
    tables = LabFeedTables(replies.sparkSession, folder)
    filtered_df = lab_replies.filter_replies(replies, matrix, parameter)
    outputs = {
        "samples": lambda: filter_measured(tables.results.read()),
        "quarantine": tables.quarantine.read,
    }
    return start(filtered_df, tables.merge_results, folder, every, **outputs)
