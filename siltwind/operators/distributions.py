"""Aggregations for pair plots: histograms, 2D histograms and kernel density estimates."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltwind.functions.numbers import is_finite
from siltwind.operators.statistics import column_summaries
from siltwind.schemas import MEASURES
from siltwind.storage.scratch import materialize

# Bin width and kernel cutoff radius for density estimation, both in units of bandwidth.
KDE_BIN_WIDTH = 1 / 64
KERNEL_RADIUS = 10


def histograms(
    df: DataFrame,
    hues: Sequence[str],
    features: Sequence[str] = MEASURES,
    n_bins: int = 20,
) -> DataFrame:
    """Count each feature's finite values in equal-width bins, for each value of each hue column.

    All groups share a feature's bins, which span its range in the whole table.
    """
    summaries = column_summaries(df, features)

    def build_bin_struct(feature: str) -> Column:
        low, high = (summaries[feature][bound] or 0.0 for bound in ("low", "high"))
        bin_index = _bin(feature, summaries[feature], n_bins)
        bin_low = low + bin_index * (high - low) / n_bins
        return F.struct(
            F.lit(feature).alias("feature"),
            bin_index.alias("bin"),
            bin_low.alias("bin_low"),
        )

    hue_structs = (
        F.struct(F.lit(hue).alias("hue"), F.col(hue).cast("string").alias("hue_value"))
        for hue in hues
    )
    return (
        df.select(*hues, F.inline(F.array(*map(build_bin_struct, features))))
        .select("feature", "bin", "bin_low", F.inline(F.array(*hue_structs)))
        .filter(F.col("bin").isNotNull() & F.col("hue_value").isNotNull())
        .groupBy("hue", "hue_value", "feature", "bin", "bin_low")
        .agg(F.count("*").alias("n"))
    )


def pair_grids(
    df: DataFrame, hue: str, features: Sequence[str] = MEASURES, n_bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram per feature pair and hue, a scalable alternative to a scatter plot."""
    summaries = column_summaries(df, features)
    pair_structs = (
        F.struct(
            F.lit(x).alias("x"),
            F.lit(y).alias("y"),
            F.col(x).alias("x_bin"),
            F.col(y).alias("y_bin"),
        )
        for x, y in combinations(features, 2)
    )
    return (
        df.select(
            hue, *(_bin(name, summaries[name], n_bins).alias(name) for name in features)
        )
        .select(hue, F.inline(F.array(*pair_structs)))
        .filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("x", "y", hue, "x_bin", "y_bin")
        .agg(F.count("*").alias("n"))
    )


def density_curves(
    df: DataFrame, features: Sequence[str] = MEASURES, n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE per feature and ``label``, scaled by the label's proportion.

    Bandwidths follow Scott's rule, and curves extend three bandwidths past the data. Values are
    binned and the kernel is applied to each bin's mean, so the cost after that aggregation does
    not grow with the row count. The error at any point is at most 1% of its curve's peak.
    """
    curve_keys = ["feature", "label"]
    long_df = df.unpivot("label", list(features), "feature", "value").filter(
        is_finite(F.col("value"))
    )
    # Safe to broadcast: there is only one row per feature and label.
    kde_params = materialize(_kde_parameters(long_df, n_points), "curves")
    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = F.col("step")
    x = start + F.col("point") * step

    def get_grid_position(offset: int) -> Column:
        return (F.col("centre") + offset * bandwidth - start) / step

    points_in_radius = F.sequence(
        F.greatest(F.floor(get_grid_position(-KERNEL_RADIUS)), F.lit(0)).cast("int"),
        F.least(F.ceil(get_grid_position(KERNEL_RADIUS)), F.lit(n_points - 1)).cast(
            "int"
        ),
    )
    kernel = F.exp(-0.5 * F.pow((x - F.col("centre")) / bandwidth, 2)) / math.sqrt(
        2 * math.pi
    )
    kernel_sums = (
        long_df.join(F.broadcast(kde_params), curve_keys)
        .withColumn(
            "pool", F.floor((F.col("value") - start) / (bandwidth * KDE_BIN_WIDTH))
        )
        .groupBy(*curve_keys, "bandwidth", "start", "step", "pool")
        .agg(F.count("*").alias("size"), F.avg("value").alias("centre"))
        .withColumn("point", F.explode(points_in_radius))
        .groupBy(*curve_keys, "point")
        .agg(F.sum(F.col("size") * kernel).alias("mass"))
    )
    density = F.coalesce("mass", F.lit(0.0)) / (F.col("n_feature") * bandwidth)
    return (
        kde_params.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .join(kernel_sums, [*curve_keys, "point"], "left")
        .select(
            *curve_keys,
            "point",
            "n",
            "bandwidth",
            x.alias("x"),
            density.alias("density")
        )
    )


def _kde_parameters(long_df: DataFrame, n_points: int) -> DataFrame:
    margin = 3 * F.col("bandwidth")
    return (
        long_df.groupBy("feature", "label")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.stddev_samp("value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        )
        .withColumns(
            {
                "n_feature": F.sum("n").over(Window.partitionBy("feature")),
                "start": F.col("low") - margin,
                "step": (F.col("high") - F.col("low") + 2 * margin) / (n_points - 1),
            }
        )
        .filter(F.col("low") < F.col("high"))
    )


def _bin(feature: str, summary: dict, n_bins: int) -> Column:
    """Return the bin index of a finite value; the last bin includes the maximum."""
    value = F.col(feature).cast("double")
    low = summary["low"]
    high = summary["high"]
    if low == high:
        return F.when(is_finite(value), 0)
    bin_index = F.least(
        F.floor(n_bins * (value - low) / (high - low)), F.lit(n_bins - 1)
    )
    return F.when(is_finite(value), bin_index.cast("int"))
