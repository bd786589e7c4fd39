"""Maintenance and data quality operators for the stored readings table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltwind.functions.numbers import finite_or_null, nan_to_null
from siltwind.operators.daily import group_by_station_day
from siltwind.operators.ordering import (
    nulls_last,
    with_preceding_aggregates,
    with_row_number,
)
from siltwind.schemas import DOUBLE, MEASURES, READING_MEASURES, STATION_TIME_KEYS

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def without_nan(readings: DataFrame) -> DataFrame:
    """Replace NaN with null in the floating-point measure columns."""
    double_cols = [name for name, dtype in READING_MEASURES.items() if dtype == DOUBLE]
    return readings.withColumns(
        {name: nan_to_null(F.col(name)) for name in double_cols}
    )


def with_lineage(
    readings: DataFrame,
    source: str,
    origin_id_col: str,
    origin_row_col: str | None = None,
) -> DataFrame:
    """Add the lineage columns that trace each reading back to its source record."""
    position = F.col(origin_row_col) if origin_row_col else F.lit(None)
    return readings.withColumns(
        {
            "source": F.lit(source),
            "origin_id": F.col(origin_id_col),
            "origin_row": position.cast("bigint"),
        }
    )


def forward_fill(readings: DataFrame) -> DataFrame:
    """Forward-fill missing measures per station and count the filled values in ``n_filled``.

    Readings with a null timestamp cannot be ordered, so they are neither filled nor used to fill.
    """
    has_timestamp = F.col("date_time").isNotNull()
    previous = {
        f"previous_{name}": F.when(has_timestamp, F.col(name)) for name in MEASURES
    }
    filled = {name: F.coalesce(name, f"previous_{name}") for name in MEASURES}
    n_filled = sum(
        (F.col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in filled.items()
    )
    order_by = ["date_time", "reading_id"]
    return (
        with_preceding_aggregates(
            without_nan(readings), order_by, by=["station_id"], latest=previous
        )
        .withColumns(filled | {"n_filled": n_filled})
        .drop(*previous)
    )


def with_sequence_numbers(readings: DataFrame) -> DataFrame:
    """Add a global ``row_id`` (from 1) and a per-station ``station_index`` (from 0) in time order.

    Both orderings take their block boundaries from the input's keys, avoiding an intermediate write.
    """
    order_by = [*nulls_last("date_time"), "reading_id"]
    numbered_df = with_row_number(
        readings, "station_index", order_by, by=["station_id"]
    )
    return with_row_number(numbered_df, "row_id", order_by, start=1, stored=readings)


def flag_duplicates(readings: DataFrame) -> DataFrame:
    """Flag all but the first-loaded reading for each station and timestamp as ``removed``.

    ``conflict`` is true when a duplicate differs from the retained reading in any measure.
    The readings are shuffled once and returned in timestamp order.
    """
    not_null_checks = [
        F.col(name).isNotNull() for name in (*STATION_TIME_KEYS, "reading_id")
    ]
    candidate = F.when(reduce(and_, not_null_checks), F.struct("reading_id", *MEASURES))
    annotated_df = with_preceding_aggregates(
        without_nan(readings),
        ["reading_id"],
        by=["date_time", "station_id"],
        earliest={"kept": candidate},
    )
    is_duplicate = F.coalesce(
        F.col("reading_id") != F.col("kept.reading_id"), F.lit(False)
    )
    differs = F.array(*MEASURES) != F.array(*(f"kept.{name}" for name in MEASURES))
    return annotated_df.withColumns(
        {"removed": is_duplicate, "conflict": is_duplicate & differs}
    ).drop("kept")


def duplicate_report(flagged_df: DataFrame) -> DataFrame:
    """Report row counts and rainfall before and after deduplication per affected station-day."""
    is_retained = ~F.col("removed")
    rain = finite_or_null(F.col("rainfall_mm"))
    return (
        group_by_station_day(flagged_df)
        .agg(
            F.count("*").alias("n_before"),
            F.count_if(is_retained).alias("n_after"),
            F.count_if("conflict").alias("n_conflicts"),
            F.sum(rain).alias("rain_before"),
            F.sum(F.when(is_retained, rain)).alias("rain_after"),
        )
        .filter(F.col("n_after") < F.col("n_before"))
    )


def reading_days(readings: DataFrame) -> DataFrame:
    """Return each station-day that has readings, with its latest timestamp as ``last_time``."""
    return group_by_station_day(readings).agg(F.max("date_time").alias("last_time"))


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Find date ranges with no readings between each station's first and last day.

    The window runs over one row per day, so partition size is bounded by the date range regardless
    of how many readings a station has.
    """
    previous_day = F.lag("fecha").over(
        Window.partitionBy("station_id").orderBy("fecha")
    )
    return (
        reading_days(readings)
        .select(
            "station_id",
            F.date_add(previous_day, 1).alias("gap_start"),
            F.date_sub("fecha", 1).alias("gap_end"),
        )
        .withColumn("n_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("n_days") > 0)
    )


def measure_quantiles(readings: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute exact count, min and max, and sketch-based quantiles, per station and measure."""

    def summarize_measure(name: str) -> Column:
        value = finite_or_null(F.col(name)).cast("double")
        quantiles = F.percentile_approx(
            value, list(QUANTILES.values()), round(1 / relative_error)
        )
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            quantiles.alias("quantiles"),
        )

    return (
        readings.groupBy("station_id")
        .agg(F.array(*map(summarize_measure, MEASURES)).alias("measures"))
        .select("station_id", F.inline("measures"))
        .filter(F.col("n") > 0)
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
