"""Deterministic binning of the five features, independent of row partitioning."""

import math
from collections import defaultdict

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltwind.operators.ordering import with_preceding_aggregates
from siltwind.schemas import BIGINT, INT, MEASURES, STRING, record
from siltwind.storage.scratch import materialize
from siltwind.storage.tables import create_small_dataframe

BIN_COLUMNS = [f"{name}_bin" for name in MEASURES]


def fit_equal_frequency_bins(df: DataFrame, n_bins: int) -> Bucketizer:
    """Fit roughly equal-frequency bins per feature, with edges midway between adjacent values.

    A high-frequency value occupies only one bin, so a feature with at most ``n_bins`` distinct
    values gets a separate bin for each.
    """
    if n_bins < 2:
        raise ValueError(f"a feature takes at least two bins, not {n_bins}")
    values = df.unpivot([], list(MEASURES), "feature", "value")
    counts = materialize(values.groupBy("feature", "value").count(), "value-counts")
    bin_size = _bin_size(counts, df.count(), n_bins)
    weight = F.least("count", bin_size)
    ranked = with_preceding_aggregates(
        counts,
        ["value"],
        ["feature"],
        totals={"before": weight},
        latest={"below": F.col("value")},
    )
    edges = (
        ranked.groupBy("feature", F.floor((F.col("before") + weight / 2) / bin_size))
        .agg(F.min_by(F.col("below") / 2 + F.col("value") / 2, "value").alias("edge"))
        .dropna()
        .collect()
    )

    def get_splits(name: str) -> list[float]:
        inner_edges = sorted({row.edge for row in edges if row.feature == name})
        return [float("-inf"), *(inner_edges or [0.0]), float("inf")]

    return _build_bucketizer([get_splits(name) for name in MEASURES])


def fit_quantile_bins(df: DataFrame, n_parts: int, n_bins: int) -> list[Bucketizer]:
    """Fit one Bucketizer per ``part``, using MLlib's tree split candidates as bin edges.

    MLlib estimates these from a sample on large datasets. Here they are computed from all rows.
    """
    if n_bins < 2:
        raise ValueError(f"a feature takes at least two bins, not {n_bins}")
    spark = df.sparkSession
    group_keys = {"part": INT, "feature": STRING}
    values = df.unpivot(["part"], list(MEASURES), "feature", "value")
    counts = materialize(values.groupBy(*group_keys, "value").count(), "value-counts")
    sizes = counts.groupBy(*group_keys).agg(
        F.sum("count").alias("n"), F.count("*").alias("n_values")
    )
    totals = {"before": F.col("count"), "place": F.lit(1)}
    latest = {"below": F.col("value")}
    ranked = materialize(
        with_preceding_aggregates(counts, ["value"], [*group_keys], totals, latest),
        "ranks",
    )
    quantiles_below = F.expr(f"((2 * before + count) * {n_bins} - 1) DIV (2 * n)")
    split_count = F.when(F.col("n_values") <= n_bins, F.col("place")).otherwise(
        quantiles_below
    )
    candidates = (
        ranked.join(F.broadcast(sizes), [*group_keys])
        .groupBy(*group_keys, split_count)
        .min("place")
    )

    # When several quantiles fall on one high-frequency value, shift the extras to the next values.
    split_ranks = defaultdict(lambda: [0])
    for part, feature, n_splits, rank in sorted(candidates.collect()):
        while len(group_ranks := split_ranks[part, feature]) <= n_splits:
            group_ranks.append(max(group_ranks[-1] + 1, rank))
    split_keys = [
        dict(zip(group_keys, key), place=rank)
        for key in split_ranks
        for rank in split_ranks[key][1:]
    ]
    split_keys = create_small_dataframe(
        spark, split_keys, record(**group_keys, place=BIGINT)
    )
    split_values = ranked.join(F.broadcast(split_keys), split_keys.columns)
    edges = defaultdict(set)
    for part, feature, prev_value, value in split_values.select(
        *group_keys, "below", "value"
    ).collect():
        edges[part, feature].add(prev_value / 2 + value / 2)

    def get_splits(part: int, name: str) -> list[float]:
        # A tree sends a value that equals the edge to the left, a Bucketizer to the right.
        inner_edges = (
            math.nextafter(edge, math.inf)
            for edge in sorted(edges[part, name] or [0.0])
        )
        return [-math.inf, *inner_edges, math.inf]

    return [
        _build_bucketizer([get_splits(part, name) for name in MEASURES])
        for part in range(n_parts)
    ]


def _build_bucketizer(splits: list[list[float]]) -> Bucketizer:
    return Bucketizer(
        splitsArray=splits,
        inputCols=list(MEASURES),
        outputCols=BIN_COLUMNS,
        handleInvalid="keep",
    )


def _bin_size(counts: DataFrame, n_rows: int, n_bins: int) -> Column:
    """Return each feature's target rows per bin, excluding values frequent enough to fill a bin."""
    rank = F.row_number().over(Window.partitionBy("feature").orderBy(F.desc("count")))
    top_counts = counts.select("count", "feature", rank.alias("place")).filter(
        F.col("place") < n_bins
    )
    remaining = dict.fromkeys(MEASURES, (n_rows, n_bins))
    for count, feature, _ in sorted(top_counts.collect(), reverse=True):
        rows, bins = remaining[feature]
        if count * bins >= rows:
            remaining[feature] = rows - count, bins - 1
    sizes = (max(math.ceil(rows / bins), 1) for rows, bins in remaining.values())
    return F.coalesce(
        *(F.when(F.col("feature") == name, n) for name, n in zip(remaining, sizes))
    )
