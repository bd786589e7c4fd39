"""Tests for source parsers and readers. All payloads, including malformed ones, are synthetic."""

import json
import math
from datetime import date, datetime
from itertools import filterfalse

import pytest
from siltwind.sources.history_documents import parse_documents, parse_series
from siltwind.sources.history_exports import parse_exports
from siltwind.sources.inputs import read_feed_files, read_table, stream_table
from siltwind.sources.lab_replies import parse_results
from siltwind.sources.rejects import usable
from siltwind.sources.station_replies import parse_readings
from siltwind.storage.files import MissingInputError
from tests.support import make_input_table, values


def make_replies_df(spark, table_name, bodies):
    id_columns = ("payload_id", "document_id", "export_id")
    rows = (
        dict.fromkeys(id_columns, i) | {"body": body} for i, body in enumerate(bodies)
    )
    return make_input_table(spark, table_name, rows)


def test_parse_readings_assigns_first_matching_reject_reason(spark):
    valid = '{"sensors": [{"data": [{"ts": 1}]}]}'
    reason_by_body = {
        valid: None,
        f" \n{valid}\n": None,
        '{"sensors": [{"data": [{"ts": 1}]}, {"data": 5}, 7]}': None,
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "null",
                "5",
                f"[{valid}]",
                "<html>",
                "{'sensors': []}",
                '{"a": NaN}',
            ],
            "invalid_json",
        ),
        **dict.fromkeys(
            [valid[:-1], valid[:20], valid + "}", valid + valid], "invalid_json"
        ),
        **dict.fromkeys(
            [
                "{}",
                '{"sensors": null}',
                '{"sensors": []}',
                '{"sensors": {}}',
                valid.title(),
            ],
            "no_sensors",
        ),
        '{"sensors": [null]}': "no_data",
        '{"sensors": [5]}': "no_data",
        '{"sensors": [{"data": "[1]"}]}': "no_data",
        '{"sensors": [{"data": []}, {"data": [{"ts": 1}]}]}': "no_data",
    }
    parsed_df = parse_readings(
        make_replies_df(spark, "sensor_payloads", reason_by_body)
    )
    assert values(parsed_df, "payload_id", "reason") == list(
        enumerate(reason_by_body.values())
    )


def test_malformed_element_does_not_affect_other_readings(spark):
    data = [
        {"ts": 60, "hum_out": 12.5},
        5,
        {"ts": "120"},
        {"ts": 1.5},
        {"ts": 0, "hum_out": [1]},
    ]
    body = json.dumps({"sensors": [{"data": data}, {"data": [{"ts": 9}]}]})
    parsed_df = parse_readings(make_replies_df(spark, "sensor_payloads", [body]))
    assert values(parsed_df, "position", "date_time", "hum_out", "reason") == [
        (0, datetime(1970, 1, 1, 0, 1), 12.5, None),
        (1, None, None, "no_time"),
        (2, None, None, "no_time"),
        (3, None, None, "no_time"),
        (4, datetime(1970, 1, 1), None, None),
    ]


def test_parse_results_casts_each_field_independently(spark):
    sample = {"fecha": "2022-11-10", "punto_de_muestreo_nombre": 'Peña "A" '}
    results = [
        {
            "id": 1,
            "muestra": sample,
            "representar_valor": " 1.5e2 ",
            "limite_deteccion": False,
        },
        {
            "id": 2,
            "muestra": {"fecha": "2022-02-30"},
            "valor": "9",
            "representar_valor": "<5",
        },
        {
            "id": 3,
            "muestra": "lost",
            "representar_valor": 7.25,
            "limite_deteccion": "false",
        },
        {"ID": 4},
    ]
    bodies = [
        json.dumps({"results": results}, indent=1),
        '{"results": []}',
        '{"code": 1}',
        "{",
    ]
    parsed_df = parse_results(make_replies_df(spark, "lab_payloads", bodies))
    assert values(
        usable(parsed_df), "sample_id", "valor", "fecha", "sitio", "limite_deteccion"
    ) == [
        (1, 150.0, date(2022, 11, 10), 'Peña "A" ', False),
        (2, None, None, None, None),
        (3, 7.25, None, None, None),
    ]
    assert values(
        parsed_df.filter("reason IS NOT NULL"), "payload_id", "position", "reason"
    ) == [
        (0, 3, "no_id"),
        (2, None, "no_results"),
        (3, None, "invalid_json"),
    ]


def test_parse_documents_aligns_cells_by_index_and_preserves_raw_text(spark):
    body = r"""{"Out": {"10": 12.50, "9": 1e2 , "2": -0}, "Dir": {"7": "N"}, "Rain": null,
                "Speed.1": {"9": "a\": 1, \\", "10": ""}, "out": {"2": 1}}"""
    valid_df = usable(
        parse_documents(make_replies_df(spark, "history_documents", [body]))
    )
    assert values(valid_df, "row_index", "out_text", "gust_text", "rain_text") == [
        (2, "-0", None, None),
        (7, None, None, None),
        (9, "1e2", 'a": 1, \\', None),
        (10, "12.50", "", None),
    ]


def test_documents_without_rows_are_rejected(spark):
    bodies = [None, '{"Out": {"0": 1}', '{"Out": {0: 1}}', '{"Out": {"0": 01}}', "{}"]
    parsed_df = parse_documents(
        make_replies_df(spark, "history_documents", [*bodies, '{"Out": {"x": 1}}'])
    )
    reasons = [reason for _, reason in values(parsed_df, "document_id", "reason")]
    assert reasons == ["invalid_json"] * 4 + ["no_rows", "unreadable_index"]


def test_corrupt_document_detection_matches_python_json_parser(spark):
    valid = r'{"Out": {"0": -1.50e+2, "1": "a\"1,\\", "2": null},"Hum":{"0":0}}'
    offsets = range(len(valid) + 1)
    bodies = [valid[:i] for i in offsets]
    for char in ("", *'"\\{}[],:-0. e'):
        bodies += [
            valid[:i] + char + valid[i + skip :] for i in offsets for skip in (0, 1)
        ]

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    parsed_df = parse_documents(make_replies_df(spark, "history_documents", bodies))
    rejected_ids = values(parsed_df.filter("reason = 'invalid_json'"), "document_id")
    assert [bodies[i] for (i,) in rejected_ids] == list(
        filterfalse(is_json_object, bodies)
    )


def test_large_document_returns_all_rows_for_selected_columns(spark):
    cells = {str(index): "NW" for index in range(100_000)}
    body = json.dumps(
        {"Dir": cells, "Gust": {index: int(index) for index in reversed(cells)}}
    )
    valid_df = usable(
        parse_documents(
            make_replies_df(spark, "history_documents", [body]), {"Gust": "gust"}
        )
    )
    assert valid_df.columns == ["document_id", "row_index", "station_id", "gust"]
    assert valid_df.filter("gust = CAST(row_index AS STRING)").count() == 100_000


def test_parse_series_returns_one_row_per_index(spark):
    valid_df = usable(
        parse_series(
            make_replies_df(spark, "history_documents", ['{"7": 1, "3": 0}']), "target"
        )
    )
    assert values(valid_df, "row_index", "target") == [(3, "0"), (7, "1")]


def test_parse_exports_maps_columns_using_each_export_header(spark):
    first = "\tWind\r\nSpeed\tDate\tSpeed\tOut\r\n1\t2/1/08\t3\t ---\r\n\r\n\tWind\r\n"
    first += "Speed\tDate\tSpeed\tOut\r\n\t31/2/08\r\n4\t3/1"
    second = "x\nDate\tOut\tSpeed\n1/1/99\t5\t6\n"
    parsed_df = parse_exports(
        make_replies_df(spark, "history_exports", [first, second, None, "x\nDate"])
    )
    columns = (
        "export_id",
        "line_no",
        "date_text",
        "out_text",
        "speed_text",
        "gust_text",
        "reason",
    )
    assert values(parsed_df, *columns) == [
        (0, 3, "2/1/08", " ---", "1", "3", None),
        (0, 7, "31/2/08", None, None, None, None),
        (0, 8, "3/1", None, "4", None, "unreadable_date"),
        (1, 3, "1/1/99", "5", "6", None, None),
        (2, None, None, None, None, None, "no_rows"),
        (3, None, None, None, None, None, "no_rows"),
    ]


@pytest.mark.parametrize(
    ("name", "parse"),
    [
        ("lab_payloads", parse_results),
        ("sensor_payloads", parse_readings),
        ("history_documents", parse_documents),
        ("history_exports", parse_exports),
    ],
)
def test_read_feed_files_matches_read_table(spark, small_data, tmp_path, name, parse):
    table_df = read_table(spark, small_data, name).filter("length(body) > 0").distinct()
    table_df = table_df.orderBy(table_df.columns[0]).limit(6)
    for row in table_df.collect():
        partitions = (
            f"{col}={row[col]}".replace(":", "%3A") for col in table_df.columns[1:-1]
        )
        partition_dir = tmp_path.joinpath(*partitions)
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{row[0]}.txt").write_bytes(row.body.encode())
    assert values(parse(read_feed_files(spark, str(tmp_path), name))) == values(
        parse(table_df)
    )


@pytest.mark.parametrize("read", [read_table, read_feed_files, stream_table])
def test_missing_input_error_includes_table_name(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="no lab_payloads"):
        read(spark, str(tmp_path / "nowhere"), "lab_payloads")


@pytest.fixture
def machine_in_denver(spark):
    jvm_timezone = spark._jvm.java.util.TimeZone
    original_timezone = jvm_timezone.getDefault()
    jvm_timezone.setDefault(jvm_timezone.getTimeZone("America/Denver"))
    yield
    jvm_timezone.setDefault(original_timezone)


def test_parsers_reject_trailing_text_after_json_object(spark):
    # These suffixes could parse as extra keys or elements if the body were interpolated into JSON.
    suffixes = [
        ',"error":"x"',
        ',"whole":true}<html>',
        ",{}",
        ',{}],"x":[1',
        "]}",
        "{}",
        " \n",
    ]
    parsers = {
        "lab_payloads": (parse_results, '{"results":[{"id":1}]}'),
        "sensor_payloads": (parse_readings, '{"sensors":[{"data":[{"ts":1}]}]}'),
        "history_documents": (parse_documents, '{"Date":{"0":"2020-01-01"}}'),
    }
    for table_name, (parse, body) in parsers.items():
        rows = [
            {"station_id": i, "body": body + suffix}
            for i, suffix in enumerate(suffixes)
        ]
        reasons = values(
            parse(make_input_table(spark, table_name, rows)), "station_id", "reason"
        )
        assert reasons == list(enumerate(["invalid_json"] * 6 + [None]))


def test_duplicate_key_with_type_mismatch_is_valid_json(spark):
    template = '{"note":1,"note":2,"sensors":[{"data":[{"ts":"soon"},{"ts":%s}]}]}'
    rows = [
        {"payload_id": i, "body": template % ts} for i, ts in enumerate(("60", "NaN"))
    ]
    parsed_df = parse_readings(make_input_table(spark, "sensor_payloads", rows))
    assert values(parsed_df, "payload_id", "reason") == [
        (0, None),
        (0, "no_time"),
        (1, "invalid_json"),
    ]


def test_numeric_display_value_preserves_raw_text(spark):
    body = (
        '{"results":[{"id":1,"valor" : 12.50,"parametro_nombre":"\\"valor\\": 1.0,"}]}'
    )
    parsed_df = parse_results(make_input_table(spark, "lab_payloads", [{"body": body}]))
    assert values(parsed_df, "display_text", "parametro_nombre") == [
        ("12.50", '"valor": 1.0,')
    ]
