"""Tests that streaming matches batch output regardless of arrival order, batch size or crashes."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from siltwind.jobs.training import predict_days
from siltwind.ml.datasets import examples
from siltwind.ml.models import Forest, fit_forest, save_model
from siltwind.operators.daily import daily_weather
from siltwind.plans import (
    laboratory_sql,
    model_input_sql,
    polling_sql,
    readings_sql,
    streams,
)
from siltwind.sources.inputs import read_table, stream_table
from siltwind.sources.station_replies import parse_readings
from siltwind.storage.batches import BatchTable
from siltwind.storage.files import MissingInputError
from siltwind.streaming import closing, daily, labelling, model_input, replies
from tests.support import assert_tables_equal, land_file, run_duckdb_query, values


@pytest.fixture
def rough_ride(spark, small_data, tmp_path, monkeypatch):
    """Return a runner that streams a shuffled table as three files, with one crash and restart.

    The crash is injected right after batch 1 is written to the ``crash_after`` table, so that
    batch is replayed with its output partially written.
    """

    def run_with_restart(table_name, start_stream, crash_after):
        rows = pq.read_table(f"{small_data}/{table_name}.parquet")
        rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
        chunk_size = len(rows) // 3
        landing_dir = tmp_path / "landing"
        original_write = BatchTable.write

        def run_stream():
            source_df = stream_table(
                spark, str(landing_dir), table_name, files_per_batch=1
            )
            return start_stream(source_df, str(tmp_path / "stream")).finish()

        def write_and_crash(table, batch_id, batch_df):
            written_df = original_write(table, batch_id, batch_df)
            if batch_id == 1 and table.path.endswith(crash_after):
                raise ConnectionError
            return written_df

        land_file(landing_dir, table_name, rows[:chunk_size])
        land_file(landing_dir, table_name, rows[chunk_size : 2 * chunk_size])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "write", write_and_crash)
            run_stream()
        land_file(landing_dir, table_name, rows[2 * chunk_size :])
        return run_stream()

    return run_with_restart


def assert_matches_sql(actual_df, sql, data_dir):
    expected = run_duckdb_query(sql, data_dir)
    assert_tables_equal(actual_df.select(expected.column_names), expected)


def test_readings_are_ingested_exactly_once(spark, rough_ride, small_data):
    run = rough_ride("sensor_payloads", replies.ingest_readings, "quarantine")
    assert_matches_sql(
        run.read("readings"), polling_sql.FIRST_DELIVERED_READINGS, small_data
    )
    parsed_df = parse_readings(read_table(spark, small_data, "sensor_payloads"))
    rejects = values(parsed_df.filter("reason IS NOT NULL"), "payload_id", "reason")
    assert rejects and values(run.read("quarantine"), "origin_id", "reason") == rejects


def test_sensor_payloads_are_aggregated_to_daily_weather(rough_ride, small_data):
    run = rough_ride("sensor_payloads", replies.replies_to_daily, "readings")
    assert_matches_sql(
        run.read("daily"), polling_sql.DAILY_WEATHER_OF_REPLIES, small_data
    )


def test_lab_corrections_apply_in_any_order(rough_ride, small_data):
    run = rough_ride("lab_payloads", replies.ingest_lab_results, "results")
    assert_matches_sql(run.read("samples"), laboratory_sql.CURRENT_SAMPLES, small_data)


def test_stale_payload_does_not_restore_withdrawn_result(spark, tmp_path):
    # Synthetic payloads: a result, its withdrawal, and a late-arriving intermediate version.
    for hour, flag, expected in [
        (1, "false", [(7,)]),
        (3, "true", []),
        (2, "false", []),
    ]:
        body = f'{{"results": [{{"id": 7, "limite_deteccion": {flag}}}]}}'
        payload = {"payload_id": hour, "matriz": 8, "parametro": 308, "body": body}
        land_file(
            tmp_path,
            "lab_payloads",
            [payload | {"fetched_at": datetime(2022, 1, 1, hour)}],
        )
        source_df = stream_table(spark, str(tmp_path), "lab_payloads")
        run = replies.ingest_lab_results(source_df, str(tmp_path / "stream")).finish()
        assert values(run.read("samples"), "sample_id") == expected


def test_late_readings_update_daily_aggregates_exactly_once(rough_ride, small_data):
    run = rough_ride("weather_readings", daily.roll_up_days, "daily")
    assert_matches_sql(run.read("daily"), readings_sql.DAILY_WEATHER, small_data)


def test_streaming_scores_match_batch_scores(spark, rough_ride, small_data, lake):
    train_df = examples(read_table(spark, small_data, "model_archive"))
    save_model(
        spark, fit_forest(train_df, Forest(max_depth=4, n_trees=5)), lake.model_folder
    )
    run = rough_ride(
        "weather_readings",
        lambda source_df, output_dir: daily.score_days(
            source_df, lake.model_folder, output_dir
        ),
        "daily",
    )
    expected_df = predict_days(
        read_table(spark, small_data, "weather_readings"), lake.model_folder
    )
    assert_tables_equal(run.read("scores"), expected_df)


def test_label_samples_separates_labelled_and_unmatched_samples(
    spark, rough_ride, small_data
):
    daily_df = daily_weather(read_table(spark, small_data, "weather_readings"))
    run = rough_ride(
        "dust_samples",
        lambda source_df, output_dir: labelling.label_samples(
            source_df, lambda: daily_df, output_dir
        ),
        "labelled",
    )
    assert_matches_sql(run.read("labelled"), model_input_sql.TRAINING_ROWS, small_data)
    joined_sql = model_input_sql.SAMPLES_WITH_ANY_WEATHER
    unmatched_sql = f"SELECT sample_id FROM ({joined_sql}) WHERE weather_date IS NULL"
    assert_matches_sql(run.read("without_weather"), unmatched_sql, small_data)


def test_out_of_order_backlog_closes_same_days_regardless_of_batch_size(
    spark, rough_ride, small_data
):
    report_df = closing.build_daily_status_report(
        rough_ride("weather_readings", closing.close_days, "gathered")
    )
    assert_tables_equal(report_df, streams.closed_days(spark, small_data))
    assert_matches_sql(report_df, readings_sql.DAILY_WEATHER, small_data)
    open_counts_df = report_df.filter("status = 'open'").groupBy("station_id").count()
    assert values(open_counts_df, "count")[-1] <= (2,)


def test_days_close_exactly_once_despite_clock_skew_late_data_and_crash(
    spark, tmp_path, monkeypatch
):
    def process_readings(*hours):
        timestamps = (
            datetime(2022, 1, 1) + timedelta(hours=h) if h is not None else None
            for h in hours
        )
        land_file(
            tmp_path,
            "weather_readings",
            [{"station_id": 1, "date_time": ts} for ts in timestamps],
        )
        source_df = stream_table(spark, str(tmp_path), "weather_readings")
        return closing.close_days(source_df, str(tmp_path / "stream"))

    def crash_before_watermark_write(
        table, batch_id, batch_df, original_write=BatchTable.write
    ):
        if table.path.endswith("marks"):
            raise ConnectionError
        return original_write(table, batch_id, batch_df)

    hour_in_2099 = 24 * (date(2099, 1, 1) - date(2022, 1, 1)).days
    next_day_hour = 36
    assert (
        process_readings(*range(12), *[hour_in_2099] * 3, next_day_hour)
        .read("published")
        .isEmpty()
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(BatchTable, "write", crash_before_watermark_write)
        process_readings(*range(12, 36))
    run = process_readings(5, None, -24, *range(37, 60))
    assert values(
        closing.build_daily_status_report(run),
        "fecha",
        "status",
        "n_readings",
        "n_late",
    ) == [
        (date(2021, 12, 31), "missed", 0, 1),
        (date(2022, 1, 1), "published", 24, 1),
        (date(2022, 1, 2), "published", 24, 0),
        (date(2022, 1, 3), "open", 12, 0),
        (date(2099, 1, 1), "open", 3, 0),
    ]
    assert values(run.read("diverted"), "reason") == [
        ("late",),
        ("late",),
        ("no_time",),
    ]


def test_model_input_updates_when_either_join_side_changes(spark, tmp_path):
    # Synthetic payloads. Reading timestamps fall on the first two days of 1970.
    def process_payloads(hour, results=(), timestamps=()):
        metadata = {
            "payload_id": hour,
            "station_id": 1,
            "fetched_at": datetime(2022, 1, 1, hour),
        }
        results = [
            {
                "id": sample_id,
                "representar_valor": value,
                "limite_deteccion": value is None,
            }
            | {"muestra": {"fecha": f"1970-01-0{day}"}}
            for sample_id, day, value in results
        ]
        body = {
            "results": results,
            "sensors": [{"data": [{"ts": ts} for ts in timestamps]}],
        }
        payload = metadata | {"matriz": 8, "parametro": 308, "body": json.dumps(body)}
        table_names = ("lab_payloads", "sensor_payloads")
        for name in table_names:
            land_file(tmp_path, name, [payload])
        source_dfs = (stream_table(spark, str(tmp_path), name) for name in table_names)
        run = model_input.join_feeds(*source_dfs, str(tmp_path / "stream")).finish()
        return values(run.read("model_input"), "sample_id", "n_readings", "label")

    assert process_payloads(1, [(7, 1, 200), (8, 2, 10), (9, 1, 10)], [0]) == [
        (7, 1, 1),
        (9, 1, 0),
    ]
    assert process_payloads(2, [], [0, 60, 86_400]) == [(7, 2, 1), (8, 1, 0), (9, 2, 0)]
    assert process_payloads(3, [(7, 2, 20), (8, 3, 10), (9, 1, None)]) == [(7, 1, 0)]


def test_stream_rejects_existing_output_without_checkpoint(spark, small_data, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "daily" / "batch=0"))
    with pytest.raises(MissingInputError, match="no checkpoint"):
        daily.roll_up_days(
            stream_table(spark, small_data, "weather_readings"), str(tmp_path)
        )
