"""Publish each station-day exactly once and divert late readings to a separate table.

The stream runs in cycles. Each cycle first ingests every file available when it started, over any
number of micro-batches, and only then determines which days are complete. The published output
therefore does not depend on batch sizes or on how readings are distributed across files.

A day is complete once its station has several readings timestamped at least one grace period after
the end of that day. A single bad timestamp is not enough, and future timestamps are ignored.
"""

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltwind.operators.daily import add_daily_totals, daily_totals, with_day
from siltwind.operators.partitioning import join_lookup
from siltwind.schemas import (
    BIGINT,
    DAILY_TOTALS,
    DATE,
    INPUT_TABLES,
    MEASURES,
    STATION_DAY_KEYS,
    STRING,
    record,
)
from siltwind.storage.batches import BatchTable
from siltwind.streaming.runs import StreamRun, start

GRACE_PERIOD = timedelta(hours=6)
MIN_READINGS_PAST_GRACE = 3

# ``n_past_grace`` counts readings whose time of day is past the sub-day part of the grace period.
OPEN_DAYS_SCHEMA = record(*DAILY_TOTALS, n_past_grace=BIGINT)
WATERMARKS_SCHEMA = record(station_id=BIGINT, last_published=DATE)
DIVERTED_READINGS_SCHEMA = record(*INPUT_TABLES["weather_readings"], reason=STRING)


class DailyStateStore:
    """State tables for one stream. End-of-cycle writes use the cycle's last micro-batch ID."""

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta, witnesses: int
    ):
        self.grace, self.witnesses = grace, witnesses
        self.gathered = BatchTable(spark, f"{folder}/gathered", OPEN_DAYS_SCHEMA)
        self.diverted = BatchTable(
            spark, f"{folder}/diverted", DIVERTED_READINGS_SCHEMA
        )
        self.published = BatchTable(spark, f"{folder}/published", DAILY_TOTALS)
        self.waiting = BatchTable(spark, f"{folder}/open", OPEN_DAYS_SCHEMA)
        self.marks = BatchTable(spark, f"{folder}/marks", WATERMARKS_SCHEMA)

    def gather(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's partial daily totals and divert late or null-timestamp readings."""
        reason = F.when(F.col("date_time").isNull(), "no_time")
        reason = reason.when(F.col("fecha") <= F.col("last_published"), "late")
        joined_df = join_lookup(
            with_day(batch_df), self.marks.read_last_batch(), ["station_id"], "left"
        )
        self.diverted.write(
            batch_id, joined_df.withColumn("reason", reason).filter(reason.isNotNull())
        )
        grace_hours = F.lit(self.grace % timedelta(days=1))
        n_past_grace = F.count_if(
            (F.col("date_time") - grace_hours).cast("date") == F.col("fecha")
        )
        on_time_df = joined_df.filter(reason.isNull())
        self.gathered.write(
            batch_id, daily_totals(on_time_df, n_past_grace=n_past_grace)
        )

    def publish(self, last_batch_id: int) -> None:
        """Publish the days that are complete as of ``last_batch_id``. Watermarks are written last."""
        previous_ids = self.marks.batches()[-1:]
        batch_ids = range(max(previous_ids, default=-1) + 1, last_batch_id + 1)
        if not batch_ids:
            return
        partials_df = self.waiting.read_batch(*previous_ids).union(
            self.gathered.read_batch(*batch_ids)
        )
        daily_df = add_daily_totals(partials_df, "n_past_grace")
        published_df = self.published.write(last_batch_id, self._complete(daily_df))
        self.waiting.write(
            last_batch_id,
            daily_df.join(published_df, list(STATION_DAY_KEYS), "left_anti"),
        )
        watermarks_df = self.marks.read_batch(*previous_ids).union(
            published_df.select(*STATION_DAY_KEYS)
        )
        last_published = F.max("last_published").alias("last_published")
        self.marks.write(
            last_batch_id, watermarks_df.groupBy("station_id").agg(last_published)
        )

    def _complete(self, daily_df: DataFrame) -> DataFrame:
        """Return the complete days. Window partitions stay small, with one row per calendar day."""
        tomorrow = datetime.now(UTC).date() + timedelta(days=1)
        latest_first = Window.partitionBy("station_id").orderBy(F.desc("fecha"))
        n_since_day_start = F.sum("n_readings").over(latest_first)
        n_since_grace_end = (
            n_since_day_start - F.col("n_readings") + F.col("n_past_grace")
        )
        reached_date = F.when(n_since_grace_end >= self.witnesses, F.col("fecha"))
        reached_date = reached_date.when(
            n_since_day_start >= self.witnesses, F.date_sub("fecha", 1)
        )
        return (
            daily_df.filter(F.col("fecha") <= tomorrow)
            .withColumn("reached", reached_date)
            .withColumn("reached", F.max("reached").over(latest_first))
            .filter(F.col("fecha") < F.date_sub("reached", self.grace.days))
        )


def close_days(
    readings: DataFrame,
    folder: str,
    every: str | None = None,
    grace: timedelta = GRACE_PERIOD,
    witnesses: int = MIN_READINGS_PAST_GRACE,
) -> StreamRun:
    """Append each day's weather once the day is complete. Published rows are never updated.

    Runs a single cycle or, if ``every`` is set, repeats with that delay between cycles until
    interrupted. Outputs: ``published``; ``open``, the totals for incomplete days; and
    ``diverted``, the readings excluded as ``late`` or ``no_time``.
    """
    spark = readings.sparkSession
    state_store = DailyStateStore(spark, folder, grace, witnesses)
    outputs = {
        "published": state_store.published.read,
        "open": lambda: state_store.waiting.read_last_batch().drop("n_past_grace"),
        "diverted": state_store.diverted.read,
    }
    # If a cycle was interrupted after publishing, commit its watermarks before reading more input.
    state_store.publish(state_store.published.next_batch() - 1)
    while True:
        run = start(readings, state_store.gather, folder, None, **outputs).finish()
        state_store.publish(state_store.gathered.next_batch() - 1)
        if not every:
            return run
        (delay,) = spark.range(1).select(F.expr(f"INTERVAL {every}")).first()
        time.sleep(delay.total_seconds())


def build_daily_status_report(run: StreamRun) -> DataFrame:
    """Return every station-day with its accepted (``n_readings``) and late (``n_late``) counts.

    ``status`` is ``published``, ``open``, or ``missed`` if all of the day's readings were late.
    """
    daily_df = run.read("published").withColumn("status", F.lit("published"))
    daily_df = daily_df.unionByName(
        run.read("open").withColumn("status", F.lit("open"))
    )
    late_counts_df = (
        with_day(run.read("diverted").filter(F.col("reason") == "late"))
        .groupBy(*STATION_DAY_KEYS)
        .agg(F.count("*").alias("n_late"))
    )
    return (
        daily_df.join(late_counts_df, list(STATION_DAY_KEYS), "full")
        .fillna({"status": "missed", "n_readings": 0, "n_late": 0})
        .select(*STATION_DAY_KEYS, "status", "n_readings", "n_late", *MEASURES)
    )
