"""Test that polling jobs load each record exactly once, even after a partial failure."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from siltwind.defaults import AS_OF
from siltwind.jobs import polling
from siltwind.jobs.readings import import_readings
from siltwind.operators.daily import daily_weather
from siltwind.plans.polling_sql import APPENDED_READINGS
from siltwind.schemas import MEASURES, STATION_TIME_KEYS
from siltwind.sources.inputs import read_table
from siltwind.sources.services import live_station_service
from siltwind.storage.tables import ReadingsTable
from tests.support import (
    assert_tables_equal,
    make_input_table,
    run_duckdb_query,
    values,
)

COLUMNS = [*STATION_TIME_KEYS, *MEASURES]


@pytest.fixture
def inputs(spark, small_data):
    table_names = ("weather_stations", "weather_readings", "sensor_payloads")
    return [read_table(spark, small_data, name) for name in table_names]


def test_update_recovers_from_partial_append(lake, inputs, small_data, monkeypatch):
    stations_df, readings_df, responses_df = inputs
    import_readings(lake, readings_df)
    original_append = ReadingsTable.append

    def append_last_day_then_fail(table, df):
        original_append(table, df.filter("date_time >= '2022-11-17'"))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ReadingsTable, "append", append_last_day_then_fail)
        polling.update_weather(lake, stations_df, responses_df, AS_OF)
    assert lake.readings.read().count() > readings_df.count()

    assert not polling.update_weather(lake, stations_df, responses_df, AS_OF).isEmpty()
    assert polling.update_weather(lake, stations_df, responses_df, AS_OF).isEmpty()
    result_df = lake.readings.read()
    appended_df = result_df.filter("source = 'api'").select(COLUMNS)
    assert_tables_equal(appended_df, run_duckdb_query(APPENDED_READINGS, small_data))
    assert result_df.filter("source = 'stored'").count() == readings_df.count()


def test_update_rerun_preserves_quarantined_rows_without_duplicates(lake, inputs):
    stations_df, readings_df, responses_df = inputs
    import_readings(lake, readings_df)
    polling.update_weather(lake, stations_df, responses_df, AS_OF)
    rejected_rows = values(lake.quarantine("station_replies").read())
    polling.update_weather(lake, stations_df, responses_df, AS_OF)
    assert (
        rejected_rows
        and values(lake.quarantine("station_replies").read()) == rejected_rows
    )


def test_update_with_empty_date_range_appends_nothing(lake, inputs):
    stations_df, readings_df, responses_df = inputs
    import_readings(lake, readings_df)
    assert polling.update_weather(
        lake, stations_df, responses_df, date(2008, 1, 1)
    ).isEmpty()


def test_incremental_refresh_matches_full_rollup_and_is_idempotent(lake, inputs):
    _, readings_df, responses_df = inputs
    polling.refresh_daily_weather(
        lake, readings_df, responses_df.filter("payload_id % 2 = 0")
    )
    updated_df = polling.refresh_daily_weather(lake, readings_df, responses_df)
    assert lake.daily_weather.read_batch(2).count() == updated_df.count() > 0

    assert polling.refresh_daily_weather(lake, readings_df, responses_df).isEmpty()
    assert lake.daily_weather.batches() == [0, 1, 2]
    all_readings_df = readings_df.select(COLUMNS).union(
        lake.late_readings.read().select(COLUMNS)
    )
    assert_tables_equal(lake.daily_weather.read(), daily_weather(all_readings_df))


def test_routing_stores_valid_readings_and_quarantines_invalid_responses(lake, inputs):
    report_df = polling.route_station_responses(lake, inputs[2])
    quarantined_df = (
        lake.quarantine("station_replies").read().filter("origin_row IS NULL")
    )
    invalid_df = report_df.filter("status != 'ok'").join(
        inputs[2].distinct(), "payload_id"
    )
    expected = values(invalid_df, "payload_id", "status", "body")
    assert (
        expected
        and values(quarantined_df, "origin_id", "reason", "content") == expected
    )
    assert (
        lake.polled_readings.read().count()
        == report_df.agg(F.sum("n_readings")).first()[0]
    )


def test_live_station_service_fetches_each_window_once(spark, lake):
    first_days = {1: None, 2: None, 3: date(1970, 1, 5)}
    stations = [{"station_id": n, "first_day": day} for n, day in first_days.items()]
    readings = [{"station_id": 1, "date_time": datetime(1970, 1, 2, 15)}]
    call_count = spark.sparkContext.accumulator(0)

    def fetch(station_id, start_ts, end_ts):
        call_count.add(1)
        return None if start_ts == 2 * 86_400 else f"{station_id}\n{end_ts - start_ts}"

    windows_df = polling.fetch_station_responses(
        lake,
        make_input_table(spark, "weather_stations", stations),
        make_input_table(spark, "weather_readings", readings),
        live_station_service(fetch, connections=2),
        as_of=date(1970, 1, 5),
    )
    assert values(windows_df, "start_ts", "status", "body") == [
        (86_400, "fetched", "1\n86400"),
        (2 * 86_400, "missing", None),
        (3 * 86_400, "fetched", "1\n86400"),
    ]
    assert call_count.value == 3
    assert lake.raw_station_replies.read().count() == 2
