"""Plans that run a streaming query over all available input and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from siltwind.jobs.polling import initialize_daily_weather
from siltwind.plans.modelling import save_archive_forest
from siltwind.schemas import (
    DAILY_WEATHER,
    MEASURES,
    STATION_DAY_KEYS,
    STATION_TIME_KEYS,
)
from siltwind.sources.inputs import read_table, stream_table
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import new_scratch_path
from siltwind.streaming import closing, daily, labelling, model_input, replies


def ingested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream station payloads into a deduplicated readings table."""
    run = replies.ingest_readings(*_prepare_stream(spark, data_dir, "sensor_payloads"))
    return run.finish().read("readings").select(*STATION_TIME_KEYS, *MEASURES)


def daily_weather_of_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream overlapping station payloads into daily weather, deduplicating the readings."""
    run = replies.replies_to_daily(*_prepare_stream(spark, data_dir, "sensor_payloads"))
    return (
        run.finish()
        .read("daily")
        .select(*STATION_DAY_KEYS, "n_readings", "last_time", *MEASURES)
    )


def current_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lab payloads into the samples table, applying corrections."""
    run = replies.ingest_lab_results(*_prepare_stream(spark, data_dir, "lab_payloads"))
    samples_df = run.finish().read("samples")
    return samples_df.select(
        "sample_id", "station_id", "fetched_at", "valor", "fecha", "sitio"
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into daily weather aggregates, including late-arriving data."""
    run = daily.roll_up_days(*_prepare_stream(spark, data_dir, "weather_readings"))
    return run.finish().read("daily").select(*DAILY_WEATHER.names)


def closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings, publish each day once, and report each day's status and late readings."""
    run = closing.close_days(*_prepare_stream(spark, data_dir, "weather_readings"))
    return closing.build_daily_status_report(run.finish())


def scored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into daily exceedance predictions using a forest fitted on the archive."""
    readings_df, stream_dir = _prepare_stream(spark, data_dir, "weather_readings")
    run = daily.score_days(
        readings_df, save_archive_forest(spark, data_dir), stream_dir
    )
    return run.finish().read("scores")


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming samples to the stored daily weather to produce labelled training rows."""
    lake = Lake.scratch(spark)
    initialize_daily_weather(lake, read_table(spark, data_dir, "weather_readings"))
    samples_df, stream_dir = _prepare_stream(spark, data_dir, "dust_samples")
    run = labelling.label_samples(samples_df, lake.daily_weather.read, stream_dir)
    return run.finish().read("labelled")


def current_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lab and sensor streams into labelled model input, regardless of arrival order."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("lab_payloads", "sensor_payloads")
    )
    run = model_input.join_feeds(*streams, new_scratch_path(spark, "stream"))
    return run.finish().read("model_input")


def _prepare_stream(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, str]:
    return stream_table(spark, data_dir, table), new_scratch_path(spark, "stream")
