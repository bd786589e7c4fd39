"""Replaying a live feed reports the late data and latency for each grace period."""

from datetime import datetime, timedelta

import pytest

from siltwind.operators.arrivals import grace_period_report
from tests.support import make_input_table, values

MIDNIGHT = datetime(2022, 3, 2)


def make_readings_df(spark, *hour_offsets):
    """Build one station's readings from (event, arrival) time pairs, in hours from midnight."""

    def to_timestamp(hour):
        return None if hour is None else MIDNIGHT + timedelta(hours=hour)

    rows = (
        {
            "station_id": 1,
            "date_time": to_timestamp(event),
            "arrived_at": to_timestamp(arrival),
        }
        for event, arrival in hour_offsets
    )
    return make_input_table(spark, "reading_arrivals", rows)


def test_longer_grace_period_includes_late_reading(spark):
    arrivals_df = make_readings_df(
        spark, (-2, -1), (-1, 5), (1, 1), (2, 2), (6, 7), (7, 8), (None, 3)
    )
    assert values(grace_period_report(arrivals_df, [0, 6, 12], witnesses=2)) == [
        (0, 1, 2, 1, 1, 6, 1, 2.0),
        (6, 1, 2, 1, 0, 6, 0, 8.0),
        (12, 1, 2, 2, 0, 6, 0, None),
    ]


def test_watermark_advances_on_later_days_but_not_on_single_bad_timestamp(spark):
    arrivals_df = make_readings_df(
        spark, (-2, -1), (500_000, 0), (1, 1), (49, 50), (-1, 50), (-3, 51)
    )
    assert values(grace_period_report(arrivals_df, [0], witnesses=2)) == [
        (0, 1, 4, 3, 1, 6, 1, 50.0)
    ]


def test_report_handles_empty_feed_and_rejects_zero_witnesses(spark):
    assert grace_period_report(make_readings_df(spark), [6], witnesses=3).isEmpty()
    with pytest.raises(ValueError, match="witness"):
        grace_period_report(make_readings_df(spark), [6], witnesses=0)
