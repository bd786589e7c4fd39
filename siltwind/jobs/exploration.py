"""Exploratory analysis of new sites directly from the raw feeds, bypassing the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.jobs.history import parse_export_readings
from siltwind.jobs.screening import validate_lab_results
from siltwind.operators.daily import daily_weather, with_weather
from siltwind.operators.samples import current_versions, filter_measured
from siltwind.operators.statistics import site_trends
from siltwind.sources.lab_replies import filter_replies
from siltwind.storage.lake import Lake


def explore_sites(lake: Lake, payloads: DataFrame, exports: DataFrame) -> DataFrame:
    """Regress PM10 on each measure per site. Only rejected records are written to the lake."""
    samples = filter_measured(
        current_versions(validate_lab_results(lake, filter_replies(payloads)))
    )
    weather = daily_weather(parse_export_readings(lake, exports))
    return site_trends(with_weather(samples, weather, "left")).select(
        "sitio",
        "measure",
        F.col("n_rows").alias("n_samples"),
        "n_pairs",
        "correlation",
        "slope",
        "intercept",
    )
