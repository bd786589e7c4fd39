"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from siltwind.functions import numbers, times
from siltwind.functions.labels import exceedance_label


def assert_expression_results(spark, expression, input_type, expected):
    df = spark.createDataFrame(
        [(input_value,) for input_value in expected], f"valor {input_type}"
    )
    assert [
        value for (value,) in df.select(expression(F.col("valor"))).collect()
    ] == list(expected.values())


def test_parse_number_accepts_only_decimal_strings(spark):
    valid_cases = {
        "12": 12,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5,
        "1.5e2": 150,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        "NaN",
        "Infinity",
        "<5",
        "12,5",
        "ERR",
        "--",
        "---",
        "",
        ".",
        "1d",
        "1\n",
        None,
    ]
    assert_expression_results(
        spark,
        numbers.parse_number,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_truncate_to_int_rounds_toward_zero(spark):
    assert_expression_results(
        spark,
        numbers.truncate_to_int,
        "double",
        {12.7: 12, -12.7: -12, 3e9: None, None: None},
    )


def test_round_to_int_rounds_half_away_from_zero(spark):
    expected = {
        12.5: 13,
        -12.5: -13,
        12.49: 12,
        0.49999999999999994: 0,
        -0.4: 0,
        1e300: None,
    }
    assert_expression_results(spark, numbers.round_to_int, "double", expected)


def test_exceedance_label_is_one_at_threshold_and_zero_for_missing_values(spark):
    expected = {149.99: 0, 150.0: 1, None: 0, math.nan: 0}
    assert_expression_results(spark, lambda _: exceedance_label(), "double", expected)


def test_parse_iso_date_rejects_invalid_and_malformed_dates(spark):
    invalid_inputs = [
        "2021-02-29",
        "2022-1-05",
        "2022-01-05 ",
        "2022-01-05T00",
        "0000-01-01",
        "2022",
        "",
    ]
    expected = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert_expression_results(spark, times.parse_iso_date, "string", expected)


def test_epoch_milliseconds_are_parsed_as_utc_dates(spark):
    expected = {
        "1668297600000": date(2022, 11, 13),
        "1668297599999": date(2022, 11, 12),
        "-1": date(1969, 12, 31),
        "2022-11-13": date(2022, 11, 13),
        "9" * 18: None,
        "9" * 30: None,
    }
    assert_expression_results(spark, times.parse_iso_or_epoch_date, "string", expected)


def test_two_digit_years_pivot_at_69(spark):
    expected = {
        "02/01/08": date(2008, 1, 2),
        "2/1/68": date(2068, 1, 2),
        "2/1/69": date(1969, 1, 2),
        "31/12/1999": date(1999, 12, 31),
    }
    invalid_inputs = ["31/02/22", "1/13/22", "1/1/202", "001/1/22", "1/1"]
    assert_expression_results(
        spark,
        times.parse_day_first_date,
        "string",
        expected | dict.fromkeys(invalid_inputs),
    )


def test_parse_twelve_hour_time(spark):
    valid_times = {
        "12:00 a": (0, 0),
        "12:15 p": (12, 15),
        "1:30 p": (13, 30),
        "02:30 a": (2, 30),
    }
    expected = {
        text: datetime(2022, 10, 2, *time) for text, time in valid_times.items()
    }
    invalid_inputs = [
        "0:30 a",
        "13:00 p",
        "1:60 a",
        "1:30 P",
        "1:30 pm",
        "1:30",
        "1:3 a",
        "---",
        None,
    ]

    def parse_on_dst_transition_day(text):
        return times.parse_twelve_hour_time(F.lit(date(2022, 10, 2)), text)

    assert_expression_results(
        spark,
        parse_on_dst_transition_day,
        "string",
        expected | dict.fromkeys(invalid_inputs),
    )


def test_epoch_seconds_are_converted_to_utc_timestamps(spark):
    expected = {1668297600: datetime(2022, 11, 13), 2**62: None, None: None}
    assert_expression_results(spark, times.epoch_to_timestamp, "bigint", expected)


def test_unrecognized_timezone_names_fall_back_to_utc(spark):
    unknown_zones = [
        "europe/madrid",
        "Europe/Madrid ",
        "+01:00",
        "PST",
        "hora local",
        "",
        None,
    ]
    expected = {"Europe/Madrid": "Europe/Madrid"} | dict.fromkeys(unknown_zones, "UTC")
    assert_expression_results(spark, times.zone_or_utc, "string", expected)


def test_day_start_epoch_ignores_dst_in_session_timezone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    day = F.lit(date(2022, 9, 11))
    assert_expression_results(
        session,
        lambda zone: times.day_start_epoch(day, zone),
        "string",
        {"UTC": 1662854400},
    )


def test_day_start_epoch_uses_first_valid_time_when_dst_skips_midnight(spark):
    utc_midnight = 1662854400
    expected = {"UTC": utc_midnight, "America/Santiago": utc_midnight + 4 * 3600}
    day = F.lit(date(2022, 9, 11))
    assert_expression_results(
        spark, lambda zone: times.day_start_epoch(day, zone), "string", expected
    )
