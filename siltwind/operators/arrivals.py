"""Replay a live feed's arrival times to choose a grace period for late-arriving readings.

A day is published once several of its station's readings have an event time at least one grace
period after the day's end. A shorter period lowers latency but excludes more late readings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltwind.operators.daily import with_day
from siltwind.operators.partitioning import join_lookup
from siltwind.schemas import STATION_DAY_KEYS

SERIES_KEYS = ("grace_hours", "station_id")


def grace_period_report(
    arrivals: DataFrame, grace_hours: Sequence[int], witnesses: int
) -> DataFrame:
    """Report latency and completeness per grace period and station.

    Each day is assumed to close as soon as ``witnesses`` readings past its grace period arrive.
    Of ``n_days``, ``n_open`` have not closed and ``n_incomplete`` closed with a reading missing.
    Of ``n_readings``, ``n_late`` arrived after their day closed. ``median_wait_hours`` is measured
    from a day's end to its closing, over days with at least one on-time reading. Resent readings
    are not deduplicated, and readings with a null timestamp are dropped.
    """
    readings = with_day(arrivals.dropna(subset=["date_time", "arrived_at"]))
    days = readings.select(*STATION_DAY_KEYS).distinct()
    # Collect a day's grace periods into one row so that each reading is shuffled only once.
    closing_times = _closing_times(readings, days, grace_hours, witnesses).groupBy(
        *STATION_DAY_KEYS
    )
    closing_times = closing_times.agg(
        F.collect_list(F.struct("grace_hours", "closed_at")).alias("closings")
    )
    closed_at = F.col("closed_at")
    n_late = F.col("n_late")
    daily_counts = (
        join_lookup(readings, closing_times, STATION_DAY_KEYS, "inner")
        .select(*STATION_DAY_KEYS, "arrived_at", F.inline("closings"))
        .groupBy(*SERIES_KEYS, "fecha", "closed_at")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("arrived_at") > closed_at).alias("n_late"),
        )
    )
    wait_hours = (closed_at - F.date_add("fecha", 1).cast("timestamp_ntz")).cast(
        "long"
    ) / 3600
    return daily_counts.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_days"),
        F.count_if(closed_at.isNull()).alias("n_open"),
        F.count_if(n_late > 0).alias("n_incomplete"),
        F.sum("n_readings").alias("n_readings"),
        F.sum(n_late).alias("n_late"),
        F.median(F.when(n_late < F.col("n_readings"), wait_hours)).alias(
            "median_wait_hours"
        ),
    )


def _closing_times(
    readings: DataFrame, days: DataFrame, grace_hours: Sequence[int], witnesses: int
) -> DataFrame:
    """Compute ``closed_at`` for each station, day and grace period.

    A day closes once ``witnesses`` qualifying readings have arrived. A reading qualifies for every
    day whose grace period ended by its event time, unless it is dated more than one day after its
    arrival. Only the first ``witnesses`` arrivals per day affect the result, so the size of each
    station's series is bounded by the number of calendar days.
    """
    if witnesses < 1:
        raise ValueError("a day needs at least one witness")
    grace_period = F.explode(F.lit(sorted(set(grace_hours)))).alias("grace_hours")
    watermark = F.col("date_time") - F.make_dt_interval(hours="grace_hours")
    arrival_window = Window.partitionBy(*SERIES_KEYS, "fecha").orderBy("arrived_at")
    first_arrivals = (
        readings.filter(
            F.col("fecha") <= F.date_add(F.col("arrived_at").cast("date"), 1)
        )
        .select("station_id", "date_time", "arrived_at", grace_period)
        .withColumn("fecha", F.date_sub(watermark.cast("date"), 1))
        .select(
            *SERIES_KEYS,
            "fecha",
            "arrived_at",
            F.row_number().over(arrival_window).alias("turn")
        )
        .filter(F.col("turn") <= witnesses)
    )
    series = first_arrivals.unionByName(
        days.select("*", grace_period), allowMissingColumns=True
    )
    desc_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.desc("fecha"), F.asc_nulls_last("turn")
    )
    arrived_at = F.col("arrived_at")
    prev_closed_at = F.col("before")
    series = series.withColumn("closed_at", F.min(arrived_at).over(desc_window))
    # Running k-th earliest arrival = running min of max(arrival, previous row's (k-1)-th earliest).
    for _ in range(witnesses - 1):
        candidate = F.when(
            arrived_at.isNotNull() & prev_closed_at.isNotNull(),
            F.greatest(arrived_at, prev_closed_at),
        )
        series = series.withColumn("before", F.lag("closed_at").over(desc_window))
        series = series.withColumn("closed_at", F.min(candidate).over(desc_window))
    return series.filter(F.col("turn").isNull()).select(
        *SERIES_KEYS, "fecha", "closed_at"
    )
