"""Plans that compute the data for exploratory charts of PM10 against weather."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.functions.numbers import nan_to_null
from siltwind.jobs.exploration import explore_sites
from siltwind.ml.datasets import with_label
from siltwind.operators import bootstrap, distributions, samples, statistics
from siltwind.plans.model_input import samples_with_any_weather
from siltwind.schemas import MEASURES
from siltwind.sources.inputs import read_feed, read_table
from siltwind.storage.lake import Lake

PROFILED_TABLES = ("weather_readings", "dust_samples", "model_archive")
WATCHED_SITE = "Alto Quenivo (QV1)"


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness in the readings, samples and archive tables."""
    profiles = (
        statistics.profile_table(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def site_series(
    spark: SparkSession, data_dir: str, site: str = WATCHED_SITE
) -> DataFrame:
    """Return one site's archived PM10 values with weather measures and exceedance labels."""
    value_cols = (nan_to_null(F.col(name)).alias(name) for name in (*MEASURES, "valor"))
    site_samples = _read_labelled_archive(spark, data_dir).filter(
        samples.in_scope(sites=[site])
    )
    return site_samples.select("sample_id", "fecha", *value_cols, "label")


def archive_without_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive, excluding rows with outlier or missing PM10 values."""
    return samples.drop_outliers(read_table(spark, data_dir, "model_archive"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the archive's features and label."""
    return statistics.correlation_matrix(
        _read_labelled_archive(spark, data_dir), [*MEASURES, "label"]
    )


def site_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of PM10 and the daily measures for each site."""
    site_samples = samples_with_any_weather(spark, data_dir).filter(
        F.col("sitio").isNotNull()
    )
    return statistics.correlation_matrix(
        site_samples, ["valor", *MEASURES], by=["sitio"]
    )


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of PM10 on each daily measure, per site."""
    trends = statistics.site_trends(samples_with_any_weather(spark, data_dir))
    return trends.select("sitio", "measure", "n_pairs", "slope", "intercept", "r2")


def site_trends_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site correlations and linear fits from raw lab responses and logger exports."""
    responses = read_feed(spark, data_dir, "lab_payloads")
    exports = read_feed(spark, data_dir, "history_exports")
    return explore_sites(Lake.scratch(spark), responses, exports)


def gust_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress PM10 on gust speed per archived site, with bootstrap confidence bands."""
    return bootstrap.trend_bands(read_table(spark, data_dir, "model_archive"))


def site_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress PM10 on each daily weather measure per site, with bootstrap confidence bands."""
    return bootstrap.trend_bands_by_measure(samples_with_any_weather(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the weather features by exceedance label and by site."""
    return distributions.histograms(
        _read_labelled_archive(spark, data_dir), ["label", "sitio"]
    )


def feature_pair_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of features, by class."""
    return distributions.pair_grids(_read_labelled_archive(spark, data_dir), "label")


def site_pair_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of the features and PM10, by site."""
    site_samples = read_table(spark, data_dir, "model_archive").filter(
        F.col("sitio").isNotNull()
    )
    return distributions.pair_grids(site_samples, "sitio", [*MEASURES, "valor"])


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each feature, by class."""
    return distributions.density_curves(_read_labelled_archive(spark, data_dir))


def _read_labelled_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_table(spark, data_dir, "model_archive"))
