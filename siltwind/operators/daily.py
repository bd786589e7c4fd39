"""Aggregate readings by station and day, and join samples to their daily weather."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from siltwind.defaults import PM10_LIMIT
from siltwind.functions.labels import exceedance_label, has_all_measures
from siltwind.functions.numbers import finite_or_null
from siltwind.operators.partitioning import join_lookup
from siltwind.schemas import AVERAGED_MEASURES, STATION_DAY_KEYS

# Daily aggregate function for each measure.
DAILY_AGGREGATES = {
    "temp_out": F.avg,
    "hum_out": F.avg,
    "rainfall_mm": F.sum,
    "wind_speed_avg": F.avg,
    "wind_speed_hi": F.max,
}


def with_day(readings: DataFrame) -> DataFrame:
    """Add ``fecha``, the calendar day of ``date_time``."""
    return readings.withColumn("fecha", F.col("date_time").cast("date"))


def distinct_days(df: DataFrame, column: str = "date_time") -> list[date]:
    """Collect a column's distinct non-null dates, which are few enough to fit on the driver."""
    return [
        day
        for (day,) in df.select(F.col(column).cast("date"))
        .dropna()
        .distinct()
        .collect()
    ]


def group_by_station_day(readings: DataFrame) -> GroupedData:
    """Group readings by station and calendar day, dropping those with a null timestamp."""
    return with_day(readings.filter(F.col("date_time").isNotNull())).groupBy(
        *STATION_DAY_KEYS
    )


def daily_weather(readings: DataFrame, **extra: Column) -> DataFrame:
    """Compute mean temperature, humidity and wind, total rain and max gust per station and day.

    Each measure is aggregated over its finite values and is null if there are none. ``extra``
    specifies additional aggregates to compute in the same pass.
    """
    measures = {
        name: agg_fn(finite_or_null(F.col(name)))
        for name, agg_fn in DAILY_AGGREGATES.items()
    }
    aggregates = {"n_readings": F.count("*")} | measures | extra
    return group_by_station_day(readings).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def daily_totals(readings: DataFrame, **extra: Column) -> DataFrame:
    """Compute daily weather with each mean's sum and count, so partial aggregates can be merged."""
    partial_aggs = {"last_time": F.max("date_time")}
    for name in AVERAGED_MEASURES:
        value = finite_or_null(F.col(name)).cast("double")
        partial_aggs |= {f"{name}_sum": F.sum(value), f"{name}_count": F.count(value)}
    return daily_weather(readings, **partial_aggs, **extra)


def add_daily_totals(totals: DataFrame, *extra: str) -> DataFrame:
    """Merge ``daily_totals`` rows into one per station and day, summing any ``extra`` columns."""
    partial_cols = [
        f"{name}_{suffix}" for name in AVERAGED_MEASURES for suffix in ("sum", "count")
    ]
    means = {
        name: F.try_divide(f"{name}_sum", f"{name}_count") for name in AVERAGED_MEASURES
    }
    return (
        totals.groupBy(*STATION_DAY_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_readings", "rainfall_mm", *partial_cols, *extra)
            ),
            *(F.max(name).alias(name) for name in ("wind_speed_hi", "last_time")),
        )
        .withColumns(means)
    )


def with_weather(samples: DataFrame, daily: DataFrame, how: str = "inner") -> DataFrame:
    """Join samples to weather on station and day; ``how="left"`` keeps unmatched samples."""
    return join_lookup(samples, daily, STATION_DAY_KEYS, how)


def sample_outcome() -> Column:
    """Return why a sample left-joined to weather is excluded from training, or ``usable``."""
    return (
        F.when(F.coalesce("limite_deteccion", F.lit(True)), "flagged")
        .when(F.col("fecha").isNull(), "no_date")
        .when(F.col("n_readings").isNull(), "no_weather")
        .when(~has_all_measures(), "missing_feature")
        .otherwise("usable")
    )


def weather_coverage(
    samples: DataFrame, daily: DataFrame, threshold: float = PM10_LIMIT
) -> DataFrame:
    """Count samples and exceedances by station and ``sample_outcome``."""
    return (
        with_weather(samples, daily, "left")
        .groupBy("station_id", sample_outcome().alias("outcome"))
        .agg(
            F.count("*").alias("n_samples"),
            F.sum(exceedance_label(threshold)).alias("n_exceeding"),
        )
    )
