"""Tests for the data that ingest jobs write to the lake. All API responses are synthetic."""

import json
import logging
from datetime import date, datetime

from siltwind.jobs.history import clean_exports, clean_history
from siltwind.jobs.imports import import_model_files
from siltwind.jobs.model_input import build_training_sets, publish_model_input
from siltwind.jobs.readings import repair_readings
from siltwind.jobs.samples import (
    initialize_samples,
    clean_samples,
    fetch_samples,
    land_lab_replies,
    merge_lab_results,
)
from siltwind.plans.model_input_sql import LABELLED_SAMPLES
from siltwind.plans.shared_sql import HAS_ALL_MEASURES, MEASURES
from siltwind.sources.inputs import read_table
from siltwind.sources.services import LabRequest, live_lab_service, recorded_lab_service
from tests.support import (
    assert_tables_equal,
    make_input_table,
    run_duckdb_query,
    values,
)


def result(sample_id, value, flagged=False, day="2022-01-01"):
    fields = {"id": sample_id, "representar_valor": value, "limite_deteccion": flagged}
    return fields | {"muestra": {"fecha": day, "punto_de_muestreo_nombre": "Peña"}}


def reply(payload_id, hour, body, page=1, parameter=308):
    if isinstance(body, list):
        body = json.dumps({"results": body}, indent=1, ensure_ascii=False)
    request = {"station_id": 1, "matriz": 8, "parametro": parameter, "page": page}
    return request | {
        "payload_id": payload_id,
        "fetched_at": datetime(2022, 2, 1, hour),
        "body": body,
    }


def test_landing_stores_latest_valid_response_unchanged(spark, lake):
    rows = [
        reply(1, 5, [result(1, 1), result(1, 2)]),
        reply(2, 4, [result(1, 3)]),
        reply(3, 6, "<html>"),
        reply(4, 1, [], page=2),
        reply(5, 1, '{"detail": "expired"}', page=3),
        reply(6, 9, [], parameter=309),
        reply(7, 9, '{"results": [{"id": 1}]}, "error": "x"'),
    ]
    responses_df = make_input_table(spark, "lab_payloads", rows)
    assert values(
        land_lab_replies(lake, responses_df, parameter=309), "payload_id"
    ) == [(6,)]
    landed_rows = values(
        land_lab_replies(lake, responses_df), "page", "n_results", "body"
    )
    assert landed_rows == [(1, 2, rows[0]["body"]), (2, 0, rows[3]["body"])]
    assert values(
        lake.quarantine("lab_replies").read(), "origin_id", "reason", "content"
    ) == [
        (3, "invalid_json", "<html>"),
        (5, "no_results", '{"detail": "expired"}'),
        (7, "invalid_json", rows[6]["body"]),
    ]


def test_live_lab_service_fetches_each_page_once_with_request_filters(spark, lake):
    call_count = spark.sparkContext.accumulator(0)

    def fetch(station_id, page, request):
        call_count.add(1)
        record = {"id": 10 * station_id + page, "representar_valor": request.parameter}
        record |= {"limite_deteccion": False, "muestra": {"fecha": str(request.start)}}
        return None if record["id"] == 21 else json.dumps({"results": [record]})

    stations_df = make_input_table(
        spark, "weather_stations", [{"station_id": n} for n in range(3)]
    )
    source = live_lab_service(
        stations_df, lambda station_id, _: [1, 5][:station_id], fetch, 2
    )
    day = date(2022, 3, 1)
    samples_df = fetch_samples(lake, source, LabRequest(start=day))
    assert values(samples_df, "sample_id", "valor", "fecha") == [
        (11, 308, day),
        (25, 308, day),
    ]
    assert values(lake.raw_lab_pages.read(), "station_id", "page") == [(1, 1), (2, 5)]
    assert values(lake.quarantine("lab_replies").read(), "station_id") == [(2,)]
    assert call_count.value == 3


def test_fetch_samples_cleans_only_results_in_date_range(spark, lake):
    rows = [
        reply(1, 1, [result(1, 10), result(9, 90)]),
        reply(
            2,
            2,
            [result(1, 11), result(2, 20, day="2022-01-02"), result(3, 30, day="soon")],
        ),
        reply(3, 3, "<html>"),
        reply(4, 4, [result(1, 12, day="2022-01-02")], page=7),
    ]
    source = recorded_lab_service(make_input_table(spark, "lab_payloads", rows))
    assert values(fetch_samples(lake, source), "sample_id", "valor") == [
        (1, 12),
        (2, 20),
        (3, 30),
    ]
    filtered_df = fetch_samples(lake, source, LabRequest(end=date(2022, 1, 1)))
    assert values(filtered_df, "sample_id", "valor") == [(1, 11)]


def test_clean_samples_deduplicates_before_dropping_flagged_results(
    spark, lake, caplog
):
    rows = [
        reply(
            1,
            2,
            [
                result(1, 10, flagged=True),
                result(2, 20),
                result(2, "21"),
                result(None, 1),
            ],
        ),
        reply(2, 1, [result(1, 11), result(2, 22), result(3, "<5", day="soon")]),
    ]
    caplog.set_level(logging.INFO, "siltwind")
    for _ in range(2):
        samples_df = clean_samples(lake, make_input_table(spark, "lab_payloads", rows))
        assert values(samples_df, "sample_id", "valor") == [(2, 21.0), (3, None)]
        assert values(lake.samples_snapshot.read()) == values(samples_df)
    assert values(lake.quarantine("lab_results").read(), "origin_row", "reason") == [
        (3, "no_id")
    ]
    assert "1 unreadable values and 1 unreadable dates" in caplog.text
    assert "{'no_id': 1}" in caplog.text


def test_merge_upserts_full_rows_and_is_idempotent(spark, lake):
    existing_rows = [{"sample_id": n, "station_id": 7, "valor": 5.0} for n in (1, 2)]
    initialize_samples(lake, make_input_table(spark, "dust_samples", existing_rows))
    responses_df = make_input_table(
        spark, "lab_payloads", [reply(1, 1, [{"id": 2}, result(3, 30, True)])]
    )
    columns = ("sample_id", "station_id", "valor", "action")
    assert values(merge_lab_results(lake, responses_df), *columns) == [
        (1, 7, 5.0, "kept"),
        (2, 1, None, "updated"),
        (3, 1, 30.0, "inserted"),
    ]
    rows_before_rerun = values(lake.merged_samples.read())
    merge_lab_results(lake, responses_df)
    assert values(lake.merged_samples.read()) == rows_before_rerun


def test_merge_ignores_stale_response(spark, lake):
    for payload_id, hour, value, action in (
        (1, 5, 200, "inserted"),
        (2, 1, 100, "kept"),
    ):
        responses_df = make_input_table(
            spark, "lab_payloads", [reply(payload_id, hour, [result(1, value)])]
        )
        assert values(merge_lab_results(lake, responses_df), "valor", "action") == [
            (200, action)
        ]


def test_import_joins_model_files_on_index_and_quarantines_unmatched_rows(
    spark, lake, tmp_path
):
    documents = {
        "model_input": [
            {
                "sitio": {"2": "", "1": " Peña "},
                "fecha": {"1": "2020-01-05", "2": 86_400_000},
            },
            {"valor": {"3": 1e-7}},
        ],
        "train_features": [
            {"temp_out": {"2": None, "1": 0.1, "4": 4}, "wind_speed_hi": {"1": 30.0}}
        ],
        "train_labels": [{"2": 0}, {"5": 1, "1": 1}, "cut short"],
        "test_features": [{"temp_out": {"3": -2.5}}],
        "test_labels": [{"3": 0}],
    }
    for name, lines in documents.items():
        (tmp_path / name).write_text("\n".join(map(json.dumps, lines)))
    df = import_model_files(lake, str(tmp_path)).drop(
        "hum_out", "rainfall_mm", "wind_speed_avg"
    )
    assert values(df) == [
        (1, date(2020, 1, 5), 0.1, 30, None, " Peña ", 1, "train"),
        (2, date(1970, 1, 2), None, None, None, "", 0, "train"),
        (3, None, -2.5, None, 1e-7, None, 0, "test"),
    ]
    unmatched_df = lake.quarantine("unpaired_indexes").read()
    assert values(unmatched_df, "origin_row", "reason") == [
        (4, "no_label"),
        (5, "no_features"),
    ]
    assert values(lake.quarantine("label_files").read(), "reason") == [
        ("invalid_json",)
    ]


def test_clean_history_applies_cutoff_and_quarantines_with_reasons(spark, lake):
    columns = {
        "Date": ["2020-01-01", "2020-01-01", "2020-01-02", "2020-02-30", "2020-01-01"],
        "Time": ["11:59 p", "12:00 a", "12:00 a", "1:00 a", "25:00"],
        "Speed": ["---", 12.7, 3, 4, 5],
    }
    body = json.dumps({name: dict(enumerate(cells)) for name, cells in columns.items()})
    rows = [
        {"document_id": 1, "station_id": 1, "body": body},
        {"document_id": 2, "station_id": 1},
    ]
    for _ in range(2):
        documents_df = make_input_table(spark, "history_documents", rows)
        history_df = clean_history(lake, documents_df, cutoff=date(2020, 1, 2))
    assert values(history_df, "origin_row", "date_time", "wind_speed_avg") == [
        (0, datetime(2020, 1, 1, 23, 59), 12),
        (1, datetime(2020, 1, 1), 12),
    ]
    assert values(lake.history_snapshot.read()) == values(history_df)
    assert values(
        lake.quarantine("history_documents").read(), "origin_row", "reason"
    ) == [
        (None, "invalid_json"),
        (3, "unreadable_date"),
        (4, "unreadable_time"),
    ]


def test_clean_exports_quarantines_only_data_lines(spark, lake):
    body = "\tTemp\nDate\tTime\tOut\n1/1/99\t1:00 p\t2\n\nDate\tTime\tOut\n---\t1:00 p\n1/1/99\t1:"
    exports_df = make_input_table(
        spark, "history_exports", [{"export_id": 1, "body": body}]
    )
    assert values(clean_exports(lake, exports_df), "date_time") == [
        (datetime(1999, 1, 1, 13),)
    ]
    quarantined_df = lake.quarantine("history_exports").read()
    reasons = dict(values(quarantined_df, "origin_row", "reason"))
    assert reasons == {6: "unreadable_date", 7: "unreadable_time"}


def test_repair_accounts_for_all_rows_and_is_idempotent(spark, lake, troubled_data):
    input_df = read_table(spark, troubled_data, "weather_readings")
    report_rows = repair_readings(lake, input_df).collect()
    repaired_df = lake.readings.read()
    removed_df = lake.removed_readings.read()
    assert values(repaired_df.unionByName(removed_df), "origin_id") == values(
        input_df, "reading_id"
    )
    assert (
        removed_df.count() == sum(row.n_before - row.n_after for row in report_rows) > 0
    )
    assert removed_df.filter("date_time IS NULL").isEmpty()
    assert repair_readings(
        lake, repaired_df.withColumnRenamed("origin_id", "reading_id")
    ).isEmpty()


def test_model_input_files_are_in_date_order(spark, lake, medium_data, tmp_path):
    tables = (
        read_table(spark, medium_data, name)
        for name in ("dust_samples", "weather_readings")
    )
    publish_model_input(lake, *tables)
    part_files = sorted((tmp_path / "lake" / "model_input").glob("*/*.json"))
    rows = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert len(part_files) > 1
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert [row["fecha"] for row in rows] == sorted(row["fecha"] for row in rows)


def test_training_sets_contain_samples_with_all_measures(
    spark, lake, troubled_data, caplog
):
    caplog.set_level(logging.INFO, "siltwind")
    table_names = ("dust_samples", "weather_readings")
    tables = (read_table(spark, troubled_data, name) for name in table_names)
    split_df = build_training_sets(lake, *tables)
    sql = f"SELECT sample_id, {MEASURES}, label FROM ({LABELLED_SAMPLES}) WHERE {HAS_ALL_MEASURES}"
    assert_tables_equal(split_df.drop("split"), run_duckdb_query(sql, troubled_data))
    test_df = spark.read.parquet(f"{lake.sets.folder()}/split=test")
    assert values(test_df.groupBy("label").count()) == [
        (label, (3 * n + 5) // 10)
        for label, n in values(split_df.groupBy("label").count())
    ]
    assert "lack weather" in caplog.text
