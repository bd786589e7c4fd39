"""Repairing duplicate loads shuffles the table once, regardless of the number of duplicates."""

from datetime import date

from siltwind.jobs.readings import repair_readings
from tests.support import collect_stage_metrics, values


def test_repair_shuffles_readings_once(spark, lake):
    # Synthetic readings: 10,000 distinct timestamps, plus 30,000 duplicates of the first.
    readings_df = spark.range(40_000).selectExpr(
        "id AS reading_id",
        "1L AS station_id",
        "timestampadd(HOUR, IF(id < 10000, id, 0), TIMESTAMP_NTZ'2020-01-01') AS date_time",
        "IF(id < 15000, 1D, 2D) AS temp_out",
        "50 AS hum_out",
        "1D AS rainfall_mm",
        "3 AS wind_speed_avg",
        "9 AS wind_speed_hi",
    )
    report = []
    shuffle_records = collect_stage_metrics(
        spark,
        lambda: report.extend(values(repair_readings(lake, readings_df))),
        "shuffleWriteRecords",
    )
    assert report == [(1, date(2020, 1, 1), 30_024, 24, 25_000, 30_024, 24)]
    assert values(lake.readings.read(), "origin_id") == [(n,) for n in range(10_000)]
    assert lake.removed_readings.read().count() == 30_000
    assert (
        sum(shuffle_records) < 41_000
        and sum(count >= 10_000 for count in shuffle_records) == 1
    )
