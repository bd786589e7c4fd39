"""Plans for processing laboratory responses and stored samples."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.defaults import AIR_MATRIX, PM10_PARAMETER
from siltwind.jobs import samples as jobs
from siltwind.operators import samples
from siltwind.session import run_concurrently
from siltwind.sources.inputs import read_feed, read_table
from siltwind.sources.lab_replies import parse_results, filter_replies
from siltwind.sources.rejects import usable
from siltwind.sources.services import LabRequest, recorded_lab_service
from siltwind.storage.lake import Lake

SCOPES = {
    "range": {"start": date(2022, 1, 1), "end": date(2022, 2, 1)},
    "from": {"start": date(2022, 1, 1)},
    "sites": {"sites": ("Acopio Velumir (HV1)", "Loma Zoquine (HV2)")},
}
REQUESTS = {
    "all": LabRequest(),
    "range": LabRequest(date(2021, 11, 1), date(2023, 1, 14)),
}


def scan_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all result versions from all responses, using the laboratory's field names."""
    results = parse_results(_read_replies(spark, data_dir)).filter(
        F.col("position").isNotNull()
    )
    return results.select(
        "payload_id",
        "position",
        "station_id",
        F.col("sample_id").alias("result_id"),
        F.col("fecha_text").alias("fecha"),
        "sitio",
        "parametro_por_matriz",
        "parametro_nombre",
        F.col("display_text").alias("valor"),
        F.col("valor").alias("representar_valor"),
        "limite_deteccion",
    )


def land_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest parseable PM10 response per station and page, and return the raw data."""
    return jobs.land_lab_replies(Lake.scratch(spark), _read_replies(spark, data_dir))


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the typed samples table from the PM10 responses."""
    return jobs.clean_samples(Lake.scratch(spark), _read_replies(spark, data_dir))


def fetched_samples(
    spark: SparkSession, data_dir: str, requests: Mapping[str, LabRequest] = REQUESTS
) -> DataFrame:
    """Fetch, land and clean recorded responses per named request, tagging rows with ``run``."""
    source = recorded_lab_service(_read_replies(spark, data_dir))
    runs = [
        partial(jobs.fetch_samples, Lake.scratch(spark), source, r)
        for r in requests.values()
    ]
    run_dfs = (
        df.select(F.lit(name).alias("run"), "*").drop("limite_deteccion")
        for name, df in zip(requests, run_concurrently(spark, runs))
    )
    return reduce(DataFrame.union, run_dfs)


def merge_late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert laboratory results into a copy of the stored samples and return the merged table."""
    lake = Lake.scratch(spark)
    jobs.initialize_samples(lake, read_table(spark, data_dir, "dust_samples"))
    return jobs.merge_lab_results(lake, _read_replies(spark, data_dir))


def results_by_scope(
    spark: SparkSession,
    data_dir: str,
    scopes: Mapping[str, Mapping] = SCOPES,
    matrix: int = AIR_MATRIX,
    parameter: int = PM10_PARAMETER,
) -> DataFrame:
    """Return results for ``matrix`` and ``parameter`` matching each named date and site scope."""
    results = parse_results(
        filter_replies(_read_replies(spark, data_dir), matrix, parameter)
    )
    matches = (
        F.when(samples.in_scope(**filters), name) for name, filters in scopes.items()
    )
    return results.filter(F.col("position").isNotNull()).select(
        F.explode(F.array_compact(F.array(*matches))).alias("scope"),
        "payload_id",
        "position",
        F.col("sample_id").alias("result_id"),
        "fecha",
        "sitio",
        "valor",
    )


def result_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PM10 result delivery delays in days, per station."""
    return samples.result_delays(
        usable(parse_results(filter_replies(_read_replies(spark, data_dir))))
    )


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct site names with sample counts and date ranges to help spot near-duplicates."""
    return samples.site_summary(read_table(spark, data_dir, "dust_samples"))


def monthly_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undersampling and measurements at or above the PM10 limit per site and month."""
    return samples.monthly_exceedance(read_table(spark, data_dir, "dust_samples"))


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "lab_payloads")
