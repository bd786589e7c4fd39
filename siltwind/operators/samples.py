"""Operators for filtering, cleaning and summarizing laboratory results."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import PM10_EXTREME, PM10_LIMIT, SAMPLES_PER_MONTH
from siltwind.functions.numbers import finite_or_null, nan_to_null
from siltwind.operators.versions import DELIVERY_ORDER, first_per_key, last_per_key
from siltwind.schemas import SAMPLES


def current_versions(results: DataFrame) -> DataFrame:
    """Return the latest version of each result with its delivery metadata.

    Results are included regardless of their detection-limit flag.
    """
    versions = results.select(*SAMPLES.names, *DELIVERY_ORDER)
    return last_per_key(versions, ["sample_id"], DELIVERY_ORDER)


def nan_values_to_null(samples: DataFrame) -> DataFrame:
    """Replace NaN with null in ``valor``."""
    return samples.withColumn("valor", nan_to_null(F.col("valor")))


def filter_measured(samples: DataFrame) -> DataFrame:
    """Keep measured samples, dropping those whose detection-limit flag is true or null."""
    return nan_values_to_null(samples.filter(~F.col("limite_deteccion")))


def in_scope(
    start: date | None = None,
    end: date | None = None,
    sites: Collection[str] | None = None,
) -> Column:
    """Build a predicate from inclusive date bounds and exact site names, each of them optional."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col("fecha") >= start
    if end is not None:
        condition &= F.col("fecha") <= end
    if sites is not None:
        condition &= F.col("sitio").isin(list(sites))
    return condition


def drop_outliers(samples: DataFrame, max_value: float = PM10_EXTREME) -> DataFrame:
    """Drop samples whose value is missing or exceeds ``max_value``."""
    return samples.filter(F.col("valor") <= max_value)


def site_summary(samples: DataFrame) -> DataFrame:
    """Summarize sample counts and date ranges for each distinct site name, including null."""
    return (
        samples.groupBy("sitio", "fecha")
        .count()
        .groupBy("sitio")
        .agg(
            F.sum("count").alias("n_samples"),
            F.count("fecha").alias("n_days"),
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
        )
    )


def monthly_exceedance(
    samples: DataFrame,
    threshold: float = PM10_LIMIT,
    min_samples: int = SAMPLES_PER_MONTH,
) -> DataFrame:
    """Report undersampling and measurements at or above ``threshold`` per site and month."""
    valid_value = F.when(~F.col("limite_deteccion"), finite_or_null(F.col("valor")))
    return (
        samples.filter(F.col("sitio").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("sitio", F.trunc("fecha", "month").alias("month"))
        .agg(
            F.count("*").alias("n_samples"),
            (F.count("*") < min_samples).alias("under_sampled"),
            F.count(valid_value).alias("n_valid"),
            F.count_if(valid_value >= threshold).alias("n_exceeding"),
            F.avg(valid_value).alias("mean_valor"),
            F.max(valid_value).alias("max_valor"),
        )
    )


def result_delays(results: DataFrame) -> DataFrame:
    """Summarize the delay in days from sampling to a result's first delivery, per station.

    The median is exact. It is computed from counts per delay, which have low cardinality because
    delays are whole days.
    """
    versions = results.select("sample_id", "station_id", "fecha", *DELIVERY_ORDER)
    return (
        first_per_key(versions, ["sample_id"], DELIVERY_ORDER)
        .filter(F.col("fecha").isNotNull())
        .groupBy(
            "station_id",
            F.datediff(F.col("fetched_at").cast("date"), "fecha").alias("days"),
        )
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("n_results"),
            F.min("days").alias("min_days"),
            F.percentile("days", 0.5, F.col("count")).alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )
