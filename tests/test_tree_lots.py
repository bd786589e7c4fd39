"""Tests that training whole trees in batches matches training them branch by branch."""

import numpy as np
from pyspark import SparkContext

from siltwind.ml import growth
from siltwind.ml.models import Forest
from siltwind.ml.nodes import Tree
from siltwind.ml.stored import StoredForests
from tests.support import generate_labelled_samples, collect_stage_metrics, values


def test_batched_training_reduces_shuffle_without_changing_predictions(
    spark, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(growth, "BLOCK_CELLS", 1_000)
    samples_df = generate_labelled_samples(spark, 3_000)
    # For a single-row dataset, about a third of the bootstrap samples are empty.
    train_dfs = [
        samples_df,
        samples_df.filter("label = 1").orderBy("sample_id").limit(1),
    ]
    forests = [Forest(8, max_features, n_trees=32) for max_features in range(1, 6)]

    def fit_and_measure_shuffle():
        models = []
        shuffle_bytes = collect_stage_metrics(
            spark,
            lambda: models.append(StoredForests.fit(train_dfs, forests)),
            "shuffleWriteBytes",
        )
        return sum(shuffle_bytes), values(
            models[0].predict([samples_df, samples_df], [3, 8])
        )

    batched_bytes, batched_predictions = fit_and_measure_shuffle()
    monkeypatch.setattr(growth, "WHOLE_TREE_CELLS", 0, raising=False)
    per_tree_bytes, per_tree_predictions = fit_and_measure_shuffle()
    assert batched_predictions == per_tree_predictions
    assert batched_bytes < per_tree_bytes / 3


def test_splits_are_unchanged_when_counts_scale_to_billions():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 8, (200, 5), np.uint8)
    weights = rng.integers(1, 9, 200)
    counts = np.array([weights, rng.binomial(weights, bins[:, 0] / 8)], float)
    tree = Tree(1, 5, 2, 1, "gini", 8)
    nodes, scaled_nodes = (tree.branch(1, bins, counts * scale) for scale in (1, 2**30))
    split_fields = ["id", "feature", "cut", "gain"]
    assert (
        len(nodes) > 31
        and nodes[split_fields].tolist() == scaled_nodes[split_fields].tolist()
    )
