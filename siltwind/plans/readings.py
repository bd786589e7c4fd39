"""Plans that summarize, inspect and repair the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from siltwind.jobs.readings import repair_readings
from siltwind.operators import arrivals, daily, readings
from siltwind.operators.ordering import first_rows, nulls_last
from siltwind.schemas import STATION_TIME_KEYS
from siltwind.sources.inputs import read_table
from siltwind.storage.lake import Lake
from siltwind.streaming.closing import MIN_READINGS_PAST_GRACE

COMPARED_GRACE_HOURS = (0, 3, 6, 12, 24, 72)


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather readings to one row per station and day."""
    return daily.daily_weather(_read_readings(spark, data_dir))


def filled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each missing measure with the station's last known value."""
    return readings.forward_fill(_read_readings(spark, data_dir))


def numbered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-station sequence numbers to readings in timestamp order."""
    keys_df = _read_readings(spark, data_dir).select("reading_id", *STATION_TIME_KEYS)
    return readings.with_sequence_numbers(keys_df).select(
        *keys_df.columns, "row_id", "station_index"
    )


def earliest_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest readings as a preview of the table."""
    sort_keys = [*nulls_last("date_time"), "reading_id"]
    return readings.without_nan(
        first_rows(_read_readings(spark, data_dir), n, sort_keys, "position")
    )


def reading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct station-day that has readings, with its latest timestamp."""
    return readings.reading_days(_read_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's history.

    Polling only moves forward, so these gaps require a manual backfill.
    """
    return readings.find_reading_gaps(_read_readings(spark, data_dir))


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated readings and report how much duplicates inflated daily rainfall."""
    return repair_readings(Lake.scratch(spark), _read_readings(spark, data_dir))


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranges and quantiles per station and measure to reveal stuck or erratic sensors."""
    return readings.measure_quantiles(_read_readings(spark, data_dir))


def grace_period_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily publication latency and missed late readings by station and grace period."""
    arrivals_df = read_table(spark, data_dir, "reading_arrivals")
    return arrivals.grace_period_report(
        arrivals_df, COMPARED_GRACE_HOURS, MIN_READINGS_PAST_GRACE
    )


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings")
