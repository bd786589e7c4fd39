"""Test that the optimized searches match MLlib and exact rules match a brute-force search."""

import math
from dataclasses import replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltwind.ml import models
from siltwind.ml.bins import fit_equal_frequency_bins
from siltwind.ml.boosting import held_out_margins
from siltwind.ml.datasets import examples
from siltwind.ml.depths import Trial, predict_by_depth
from siltwind.ml.models import Forest
from siltwind.ml.rules import fit_rules, rules_table
from siltwind.ml.splits import ticket, train_rows, with_split
from siltwind.schemas import MEASURES
from siltwind.sources.inputs import read_table
from tests.support import make_input_table, values


@pytest.fixture(scope="module")
def split(spark, medium_data):
    return with_split(examples(read_table(spark, medium_data, "model_archive")))


def gini(labels):
    return Fraction(int(labels.sum()) * int(len(labels) - labels.sum()), len(labels))


def brute_force_best_split(features, labels):
    """Return the (feature index, midpoint) with the lowest Gini impurity, or None for a leaf."""
    candidates = []
    for feature, column in enumerate(
        features.T if 0 < labels.sum() < len(labels) else ()
    ):
        for low, high in pairwise(np.unique(column)):
            left = column <= low
            candidates.append(
                (gini(labels[left]) + gini(labels[~left]), feature, (low + high) / 2)
            )
    return min(candidates)[1:] if candidates else None


@pytest.mark.parametrize(
    "forest", [Forest(n_trees=4), Forest.single_tree()], ids=["forest", "tree"]
)
def test_truncated_model_matches_mllib_fit_at_same_max_depth(split, forest):
    depths = [2, 10, 14]
    with models.prepared(train_rows(split)) as train_df:
        rows = predict_by_depth([Trial(forest, train_df, split)], depths).collect()
        for depth in depths:
            model = models.fit_prepared(
                replace(forest, max_depth=depth).estimator(), train_df
            )
            expected = dict(
                values(models.predict(model, split), "sample_id", "probability")
            )
            actual = {
                row.sample_id: row.probability for row in rows if row.max_depth == depth
            }
            assert actual == pytest.approx(expected)


def test_merged_forest_averages_subforests_after_save_and_load(spark, split, lake):
    forest = Forest(max_depth=4, n_trees=27)
    subforests = forest.groves()
    assert [subforest.n_trees for subforest in subforests] == [9, 9, 9]

    def predict_proba(model):
        predictions = values(models.predict(model, split), "sample_id", "probability")
        return [probability for _, probability in predictions]

    probabilities = [
        predict_proba(models.fit_forest(split, subforest)) for subforest in subforests
    ]
    assert len(set(map(tuple, probabilities))) == len(subforests)
    models.save_model(spark, models.fit_forest(split, forest), lake.model_folder)
    loaded_model = models.load_model(spark, lake.model_folder)
    assert predict_proba(loaded_model) == pytest.approx(np.mean(probabilities, axis=0))
    merged = loaded_model.stages[-1]
    assert (merged.getNumTrees, merged.getMaxDepth(), merged.getSeed()) == (
        27,
        4,
        forest.seed,
    )


@pytest.mark.parametrize(
    ("depth", "n_trees", "fit_rows"), [(3, 12, 10_000), (2, 3, 500)]
)
def test_boosting_search_fold_scores_match_mllib(split, depth, n_trees, fit_rows):
    cv_df = split.withColumn("fold", F.expr("int(split = 'train')"))
    margins = held_out_margins(
        cv_df, 1, [depth], [n_trees], [0.1], models.ENSEMBLE_BINS, fit_rows
    )
    margins = margins.toPandas()
    probs = np.repeat(
        1 / (1 + np.exp(-2 * margins.score)), margins.n_positive + margins.n_negative
    )
    train_df = train_rows(split).orderBy(ticket(0)).limit(fit_rows)
    gbt_df = models.predict(
        models.fit_boosting(train_df, depth, n_trees), cv_df.where("fold = 0")
    )
    assert sorted(probs) == pytest.approx([p for (p,) in values(gbt_df, "probability")])


def archive(spark, rows):
    records = (
        dict(zip(MEASURES, row)) | {"sample_id": sample_id, "valor": 150 * row[-1]}
        for sample_id, row in enumerate(rows)
    )
    return examples(make_input_table(spark, "model_archive", records))


def test_binning_handles_low_cardinality_high_cardinality_and_constant_features(spark):
    rows = [(min(n, 3) * 2, n, 1, 1, 1, 0) for n in range(100)]
    low_card, high_card, const, *_ = fit_equal_frequency_bins(
        archive(spark, rows), 4
    ).getSplitsArray()
    assert low_card == [-math.inf, 1, 3, 5, math.inf]
    assert high_card[1:-1] == [24.5, 49.5, 74.5] and len(const) == 3


@pytest.mark.parametrize("seed", range(2))
def test_rules_match_brute_force_on_tied_data(spark, seed):
    table = np.random.default_rng(seed).integers(0, [3, 3, 1, 2, 3, 2], size=(24, 6))
    table[:, 4] = table[:, 1]
    expected = []

    def build_expected_tree(node, rows):
        best_split = (
            brute_force_best_split(rows[:, :-1], rows[:, -1]) if node < 8 else None
        )
        feature, threshold = (
            (MEASURES[best_split[0]], best_split[1]) if best_split else (None, None)
        )
        expected.append((node, feature, threshold, len(rows), rows[:, -1].sum()))
        if best_split:
            build_expected_tree(2 * node, rows[rows[:, best_split[0]] <= threshold])
            build_expected_tree(2 * node + 1, rows[rows[:, best_split[0]] > threshold])

    build_expected_tree(1, table)
    rules = rules_table(spark, fit_rules(archive(spark, table.tolist())))
    assert values(
        rules, "node", "feature", "threshold", "n_rows", "n_positive"
    ) == sorted(expected)


def test_identical_features_with_conflicting_labels_yield_single_leaf(spark):
    rules = rules_table(
        spark, fit_rules(archive(spark, [(1, 1, 1, 1, 1, 0), (1, 1, 1, 1, 1, 1)]))
    )
    assert values(rules) == [(1, 0, None, None, 2, 1, 0)]


def test_partition_size_grows_before_partition_count(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 10)
    df = spark.range(400).selectExpr("id AS sample_id", "0 AS label")
    df = df.withColumns(dict.fromkeys(MEASURES, F.col("sample_id")))
    with models.prepared(df) as train_df:
        assert train_df.rdd.getNumPartitions() == 6
    monkeypatch.setattr(models, "MOST_PARTITION_ROWS", 50)
    with models.prepared(df) as train_df:
        assert train_df.rdd.getNumPartitions() == 8
