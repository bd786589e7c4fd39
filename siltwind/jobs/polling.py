"""Poll the station service and keep the readings and daily weather tables up to date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.functions.times import in_monthly_date_ranges
from siltwind.jobs.screening import quarantine, validate_readings
from siltwind.operators import polling
from siltwind.operators.daily import daily_weather, distinct_days, with_day
from siltwind.operators.partitioning import join_lookup
from siltwind.operators.readings import reading_days, with_lineage
from siltwind.schemas import MEASURES, STATION_DAY_KEYS, STATION_TIME_KEYS
from siltwind.sources import station_replies
from siltwind.sources.rejects import usable
from siltwind.sources.services import WINDOW_KEYS, ReplySource
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import materialize


def fetch_station_responses(
    lake: Lake,
    stations: DataFrame,
    readings: DataFrame,
    source: ReplySource,
    as_of: date,
) -> DataFrame:
    """Fetch each pending station-day from ``source`` once and land the raw responses.

    Responses are appended as a new batch. Returns one row per request window, with a ``status`` of
    ``fetched`` or ``missing``.
    """
    start_days = polling.with_start_day(stations, polling.last_times(readings))
    pending_windows = polling.daily_windows(start_days, as_of).select(
        *WINDOW_KEYS, "end_ts"
    )
    windows = materialize(pending_windows, "windows")
    landed = lake.raw_station_replies.write(
        lake.raw_station_replies.next_batch(), source(windows)
    )
    status = F.when(F.col("payload_id").isNull(), "missing").otherwise("fetched")
    return windows.join(landed.drop("end_ts"), list(WINDOW_KEYS), "left").select(
        *windows.columns, status.alias("status"), "payload_id", "body"
    )


def route_station_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Store readings from valid responses and quarantine the rest, so no day fails silently.

    Returns one row per distinct response, with its ``status`` and the number of readings with and
    without a timestamp.
    """
    parsed = station_replies.parse_readings(
        station_replies.deduplicate_replies(responses)
    )
    parsed = quarantine(lake, "station_replies", parsed, station_replies.ORIGIN)
    lake.polled_readings.replace(_with_api_origin(polling.as_stored(usable(parsed))))
    status = F.when(F.col("position").isNull(), F.col("reason")).otherwise("ok")
    return parsed.groupBy(
        "payload_id", "station_id", "start_ts", "n_deliveries", status.alias("status")
    ).agg(
        F.count("date_time").cast("int").alias("n_readings"),
        (F.count("position") - F.count("date_time")).cast("int").alias("n_untimed"),
    )


def append_all_readings(lake: Lake, responses: DataFrame) -> DataFrame:
    """Append all valid readings without deduplicating, and return the full table."""
    polled = validate_readings(lake, responses)
    lake.readings.append(_with_api_origin(polling.as_stored(polled)))
    if lake.last_times.batches():
        _advance_watermarks(lake, polled)
    return lake.readings.read()


def update_weather(
    lake: Lake, stations: DataFrame, responses: DataFrame, as_of: date
) -> DataFrame:
    """Append each station's readings from its last stored day to the day before ``as_of``.

    Readings are deduplicated by station and timestamp. Per-station watermarks are persisted, so
    only the first update scans the full table. Watermarks advance after the append, so an
    interrupted run is retried from the same days. Returns the readings appended by this run.
    """
    if not lake.last_times.batches():
        _advance_watermarks(lake, lake.readings.read())
    start_days = polling.with_start_day(stations, lake.last_times.read_last_batch())
    start_days = materialize(start_days, "start-days")
    polled = validate_readings(
        lake, polling.replies_in_gap(responses, start_days, as_of)
    )
    new_readings = _find_new_readings(
        polled, lake.readings.read_near(distinct_days(polled))
    )
    lake.readings.append(new_readings)
    _advance_watermarks(lake, polled)
    return new_readings


def initialize_daily_weather(lake: Lake, readings: DataFrame) -> None:
    """Initialize the daily table from the stored readings. No-op if already initialized."""
    lake.daily_weather.write(0, daily_weather(readings))


def refresh_daily_weather(
    lake: Lake, stored: DataFrame, responses: DataFrame
) -> DataFrame:
    """Recompute and upsert only the days that have new readings in the responses.

    ``stored`` is never modified. New readings are persisted to the lake so later runs include them.
    This happens after the upsert, so a retry of an interrupted run still detects them as new.
    Returns the affected days, with ``n_new`` and an ``action`` of ``inserted`` or ``updated``.
    """
    initialize_daily_weather(lake, stored)
    columns = [*STATION_TIME_KEYS, *MEASURES]
    polled = validate_readings(lake, responses)
    existing = (
        stored.select(*columns)
        .unionByName(lake.late_readings.read_or_empty().select(*columns))
        .filter(in_monthly_date_ranges(F.col("date_time"), distinct_days(polled)))
    )
    new_readings = _find_new_readings(polled, existing)
    affected = join_lookup(
        with_day(existing), reading_days(new_readings), STATION_DAY_KEYS, "left_semi"
    )
    readings = affected.unionByName(new_readings, allowMissingColumns=True)
    days = materialize(
        daily_weather(readings, n_new=F.count("origin_id")), "touched-days"
    )

    if not days.isEmpty():
        lake.daily_weather.write(lake.daily_weather.next_batch(), days)
        lake.late_readings.append(new_readings)
    action = F.when(F.col("n_readings") > F.col("n_new"), "updated").otherwise(
        "inserted"
    )
    return days.withColumn("action", action)


def _find_new_readings(polled: DataFrame, stored: DataFrame) -> DataFrame:
    new_readings = polling.first_versions(
        polling.not_yet_stored(polling.as_stored(polled), stored)
    )
    return materialize(_with_api_origin(new_readings), "new-readings")


def _with_api_origin(polled: DataFrame) -> DataFrame:
    return with_lineage(polled, "api", *station_replies.ORIGIN)


def _advance_watermarks(lake: Lake, readings: DataFrame) -> None:
    timestamps = lake.last_times.read_last_batch().unionByName(
        readings.select(*STATION_TIME_KEYS)
    )
    lake.last_times.write(lake.last_times.next_batch(), polling.last_times(timestamps))
