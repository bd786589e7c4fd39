"""Plans for parsing, cleaning and summarizing downloaded station history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.defaults import HISTORY_CUTOFF
from siltwind.functions.times import parse_iso_or_epoch_date
from siltwind.jobs import history as jobs
from siltwind.operators import history
from siltwind.operators.daily import daily_weather
from siltwind.schemas import MEASURES, STATION_TIME_KEYS
from siltwind.sources import history_documents, history_exports
from siltwind.sources.inputs import read_feed
from siltwind.sources.rejects import usable
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import materialize


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse column-oriented JSON downloads into rows of raw string values."""
    return usable(history_documents.parse_documents(_read_documents(spark, data_dir)))


def scan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tab-separated downloads into rows of raw string values."""
    return usable(
        history_exports.parse_exports(read_feed(spark, data_dir, "history_exports"))
    )


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the readings table from JSON history before the cutoff."""
    readings = jobs.clean_history(Lake.scratch(spark), _read_documents(spark, data_dir))
    return _select_with_origin(readings, *history_documents.ORIGIN_COLUMNS)


def clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the readings table from the tab-separated downloads."""
    readings = jobs.clean_exports(
        Lake.scratch(spark), read_feed(spark, data_dir, "history_exports")
    )
    return _select_with_origin(readings, *history_exports.ORIGIN)


def unfilled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed history before the cutoff, with no-signal sentinels set to null, not filled."""
    history_df = history.before_cutoff(
        _read_timestamped_cells(spark, data_dir), HISTORY_CUTOFF
    )
    columns = (
        *history_documents.ORIGIN_COLUMNS,
        *STATION_TIME_KEYS,
        *MEASURES,
        "n_sentinels",
    )
    return history.no_signal_as_null(history_df).select(*columns)


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all JSON history, with no cutoff, and aggregate it by station and day."""
    return daily_weather(
        jobs.parse_document_readings(
            Lake.scratch(spark), _read_documents(spark, data_dir)
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per logger and column, including the longest run of sentinel values."""
    column_mapping = {
        logger_col: text_col
        for logger_col, text_col in history_documents.LOGGER_COLUMNS.items()
        if text_col in history.MEASURE_CELLS.values()
    }
    history_df = materialize(_read_timestamped_cells(spark, data_dir), "history-cells")
    return history.cell_quality(
        history_df, history_documents.ORIGIN_COLUMNS, column_mapping
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "history_documents")


def _read_timestamped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = history_documents.parse_documents(_read_documents(spark, data_dir))
    return usable(history.with_times(parsed_df, parse_iso_or_epoch_date))


def _select_with_origin(
    readings: DataFrame, id_alias: str, row_alias: str
) -> DataFrame:
    lineage_cols = (
        F.col("origin_id").alias(id_alias),
        F.col("origin_row").alias(row_alias),
    )
    return readings.select(*lineage_cols, *STATION_TIME_KEYS, *MEASURES)
