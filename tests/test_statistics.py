"""Tests for statistics on edge-case inputs and for approximations against exact results."""

import math

import numpy as np
import pytest

from siltwind.ml.datasets import with_label
from siltwind.ml.metrics import confusion_matrix, roc_auc
from siltwind.operators import statistics
from siltwind.operators.bootstrap import (
    chunk_draw_counts,
    trend_bands,
    trend_bands_by_measure,
)
from siltwind.operators.distributions import density_curves
from siltwind.operators.readings import QUANTILES
from siltwind.plans import exploration, readings
from siltwind.schemas import MEASURES
from siltwind.sources.inputs import read_table
from tests.support import (
    assert_tables_equal,
    make_input_table,
    collect_stage_metrics,
    values,
)


def test_constant_columns_have_null_correlation_and_standardize_to_zero(spark):
    rows = [(1e9 + 1, 0.1, None), (1e9 + 3, 0.1, None), (math.inf, 0.1, None)]
    df = spark.createDataFrame(rows, "a double, flat double, void double")
    column_pairs = [("a", "a"), ("a", "flat"), ("flat", "a"), ("a", "void")]
    stats_df = statistics.pair_statistics(df, column_pairs)
    assert values(
        stats_df, "x", "y", "n_pairs", "correlation", "slope", "intercept"
    ) == [
        ("a", "a", 2, 1.0, 1.0, 0.0),
        ("a", "flat", 2, None, 0.0, 0.1),
        ("a", "void", 0, None, None, None),
        ("flat", "a", 2, None, None, None),
    ]
    assert values(statistics.standardize(df, df.columns)) == [
        (None, 0.0, None),
        (-1.0, 0.0, None),
        (1.0, 0.0, None),
    ]


def test_correlation_shuffles_rows_for_small_sites_and_moments_for_large_sites(spark):
    # Skewed synthetic data in 8 partitions: 250 sites have one row per partition, one has the rest.
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "least(id % 2500, 250) AS site",
        *(f"hash(id, '{name}') AS {name}" for name in MEASURES),
    )
    actual = []

    def collect_correlations():
        actual.extend(values(statistics.correlation_matrix(df, MEASURES, ["site"])))

    assert (
        sum(collect_stage_metrics(spark, collect_correlations, "shuffleWriteRecords"))
        < 5_000
    )
    expected = df.toPandas().groupby("site").corr().stack().sort_index()
    assert [row[:3] for row in actual] == list(expected.index)
    assert [row[4] for row in actual] == pytest.approx(list(expected))


def test_grouped_correlations_handle_null_keys_duplicates_and_non_finite_values(spark):
    # Synthetic samples for a small site, duplicated to create a large site.
    points = [
        (1.0, 2.0),
        (2.0, 5.0),
        (4.0, 3.0),
        (math.nan, 1.0),
        (3.0, math.inf),
        (None, None),
    ]
    for small, large in [(None, ""), ("", None)]:
        rows = [(small, *point) for point in points] + [
            (large, *point) for point in points
        ] * 9
        df = spark.createDataFrame(
            [*rows, ("c", 1.0, None)], "site string, a double, b double"
        )
        matrix_df = statistics.correlation_matrix(df, ["a", "b"], ["site"])
        expected_df = statistics.pair_statistics(
            df, [(x, y) for x in "ab" for y in "ab"], ["site"]
        )
        assert_tables_equal(matrix_df, expected_df.select(matrix_df.columns))
    assert statistics.correlation_matrix(df.limit(0), ["a", "b"], ["site"]).isEmpty()


def test_reports_return_zero_counts_for_empty_tables(spark):
    profile_df = statistics.profile_table(make_input_table(spark, "dust_samples", []))
    assert values(profile_df, "n_rows", "n_present") == [(0, 0)] * 6
    matrix_df = confusion_matrix(spark.createDataFrame([], "label int, prediction int"))
    assert values(matrix_df, "n") == [(0,)] * 4


def test_roc_auc_counts_tied_pairs_as_half(spark):
    rows = [
        ("a", 1.0, 0),
        ("a", 2.0, 0),
        ("a", 2.0, 1),
        ("a", 0.0, 1),
        ("a", math.nan, 1),
    ]
    df = spark.createDataFrame(
        [*rows, ("b", 1.0, 1)], "model string, margin double, truth int"
    )
    assert values(roc_auc(df, "margin", "truth", ["model"])) == [
        ("a", 2, 2, 1.5 / 4),
        ("b", 1, 0, None),
    ]


def test_approximate_quantiles_are_within_rank_error(spark, troubled_data):
    readings_pdf = read_table(spark, troubled_data, "weather_readings").toPandas()
    rows = readings.measure_quantiles(spark, troubled_data).collect()
    assert len(rows) == readings_pdf.station_id.nunique() * len(MEASURES)
    for row in rows:
        observed = readings_pdf[readings_pdf.station_id == row.station_id][
            row.measure
        ].to_numpy()
        observed = observed[np.isfinite(observed)]
        assert (row.n, row.min_value, row.max_value) == (
            len(observed),
            observed.min(),
            observed.max(),
        )
        for name, probability in QUANTILES.items():
            assert row[name] in observed
            assert (observed < row[name]).mean() <= probability + 0.005
            assert (observed <= row[name]).mean() >= probability - 0.005


def assert_curves_within_tolerance(curves_df, samples_pdf):
    for (feature, label), curve in (
        curves_df.orderBy("point").toPandas().groupby(["feature", "label"])
    ):
        finite_pdf = samples_pdf[np.isfinite(samples_pdf[feature])]
        observed = finite_pdf[finite_pdf.label == label][feature].to_numpy()
        bandwidth = observed.std(ddof=1) * len(observed) ** -0.2
        x = np.linspace(
            observed.min() - 3 * bandwidth, observed.max() + 3 * bandwidth, 200
        )
        exact = np.exp(-0.5 * ((x[:, None] - observed) / bandwidth) ** 2).sum(axis=1)
        exact /= len(finite_pdf) * bandwidth * math.sqrt(2 * math.pi)
        assert curve.x.tolist() == pytest.approx(x)
        assert curve.density.tolist() == pytest.approx(exact, abs=0.001 * exact.max())


def test_density_curves_match_exact_kde(spark, troubled_data):
    curves_df = exploration.feature_density_curves(spark, troubled_data)
    assert curves_df.count() == len(MEASURES) * 2 * 200
    archive_df = read_table(spark, troubled_data, "model_archive")
    assert_curves_within_tolerance(curves_df, with_label(archive_df).toPandas())


def test_density_curves_handle_extreme_outlier_and_skip_constant_groups(spark):
    rain_expr = "CASE WHEN id < 5 THEN 3 WHEN id = 5 THEN 1e6 ELSE id % 977 END"
    df = spark.range(40_000).selectExpr(
        "int(id < 5) AS label", f"double({rain_expr}) AS rain"
    )
    curves_df = density_curves(df, ["rain"])
    assert values(curves_df.select("label").distinct()) == [(0,)]
    assert_curves_within_tolerance(curves_df, df.toPandas())


def test_chunk_draw_counts_follow_multinomial_distribution():
    draws = np.array(
        [chunk_draw_counts(chunk, 47, 10, 20_000, site_seed=1) for chunk in range(5)]
    )
    chunk_sizes = np.array([10, 10, 10, 10, 7])
    assert (draws.sum(axis=0) == 47).all()
    assert draws.mean(axis=1) == pytest.approx(chunk_sizes, rel=0.02)
    assert draws.var(axis=1) == pytest.approx(
        chunk_sizes * (1 - chunk_sizes / 47), rel=0.05
    )


@pytest.mark.parametrize("in_small_chunks", [False, True])
def test_trend_bands_match_numpy_bootstrap(spark, medium_data, in_small_chunks):
    archive_df = read_table(spark, medium_data, "model_archive")
    if in_small_chunks:
        bands = trend_bands(archive_df, chunk_rows=16)
    else:
        bands = exploration.gust_trend_bands(spark, medium_data)
    sites = (
        archive_df.dropna(subset=["valor", "wind_speed_hi"]).toPandas().groupby("sitio")
    )
    bands = bands.orderBy("point").toPandas().groupby("sitio")
    within_bounds = []
    assert set(bands.groups) == {
        site for site, pdf in sites if pdf.wind_speed_hi.nunique() > 1
    }
    for site, band in bands:
        x, y = sites.get_group(site)[["wind_speed_hi", "valor"]].to_numpy().T
        grid = np.linspace(x.min(), x.max(), 100)
        assert band.fitted.tolist() == pytest.approx(
            np.polyval(np.polyfit(x, y, 1), grid)
        )
        assert (band.lower <= band.upper).all()
        if len(x) >= 30:
            indices = np.random.default_rng(0).integers(len(x), size=(len(x), 10_000))
            dx = x[indices] - x[indices].mean(axis=0)
            dy = y[indices]
            slopes = (dx * dy).sum(axis=0) / (dx * dx).sum(axis=0)
            fitted_lines = dy.mean(axis=0) + slopes * (
                grid[:, None] - x[indices].mean(axis=0)
            )
            p01, p05, p95, p99 = np.percentile(fitted_lines, [1, 5, 95, 99], axis=1)
            within_bounds += list(
                band.lower.between(p01, p05) & band.upper.between(p95, p99)
            )
    assert np.mean(within_bounds) >= 0.98


def test_trend_bands_are_computed_for_each_non_constant_measure(spark):
    rows = [
        {
            "sample_id": n,
            "sitio": site,
            "valor": 2.0 * n + 1,
            "temp_out": n,
            "rainfall_mm": 0.0,
        }
        | {"wind_speed_hi": 10 - n if n else None}
        for n in range(5)
        for site in ("a:b", None)
    ]
    bands_df = trend_bands_by_measure(
        make_input_table(spark, "model_archive", rows), n_points=2
    )
    assert values(bands_df) == [
        ("a:b", measure, point, n_pairs, x, *[pytest.approx(expected_y)] * 3)
        for measure, point, n_pairs, x, expected_y in [
            ("temp_out", 0, 5, 0, 1),
            ("temp_out", 1, 5, 4, 9),
            ("wind_speed_hi", 0, 4, 6, 9),
            ("wind_speed_hi", 1, 4, 9, 3),
        ]
    ]


def test_trend_bands_avoid_shuffling_resamples_for_small_sites(spark):
    samples_df = spark.range(500).selectExpr(
        "id AS sample_id",
        "string(id % 50) AS sitio",
        "id AS wind_speed_hi",
        "sin(id) AS valor",
    )
    bands = []
    shuffle_records = collect_stage_metrics(
        spark,
        lambda: bands.extend(trend_bands(samples_df).collect()),
        "shuffleWriteRecords",
    )
    assert len(bands) == 50 * 100 and all(row.lower < row.upper for row in bands)
    assert sum(shuffle_records) < 5 * 500
