"""The boosting grid search uses every training row and fits each ensemble once."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siltwind.ml import boosting
from siltwind.ml.bins import BIN_COLUMNS
from siltwind.ml.boosting import held_out_margins, staged_margins
from siltwind.ml.metrics import roc_auc_of_counts
from siltwind.ml.search import BoostingGrid
from siltwind.schemas import MEASURES
from tests.support import (
    assert_tables_equal,
    generate_labelled_samples,
    collect_stage_metrics,
    values,
)


@pytest.fixture(scope="module")
def folded(spark):
    return generate_labelled_samples(spark, 2_000).withColumn(
        "fold", F.expr("int(sample_id % 2)")
    )


def test_ensemble_is_fitted_once_regardless_of_scored_row_count(spark, folded):
    margins_df = held_out_margins(folded, 1, [2], [2], [0.1], 32, fit_rows=50)
    rows = []
    assert (
        max(
            collect_stage_metrics(
                spark, lambda: rows.extend(margins_df.collect()), "numCompleteTasks"
            )
        )
        < 10
    )
    assert sum(row.n_positive + row.n_negative for row in rows) == 1_000


def test_fit_uses_all_training_fold_rows_by_default(spark):
    samples_df = spark.range(600_010).selectExpr(
        "id AS sample_id", "int(id % 4 = 0) AS label", "int(id < 600000) AS fold"
    )
    samples_df = samples_df.withColumns(dict.fromkeys(MEASURES, F.lit(1.0)))
    margins_df = held_out_margins(
        samples_df, 1, [1], [1], [0.1], 32, BoostingGrid().fit_rows
    )
    assert values(margins_df, "score", "n_positive", "n_negative") == [(-0.5, 3, 7)]


def test_pooling_scores_reduces_row_count_and_preserves_roc_auc(folded):
    unpooled_df, pooled_df = (
        held_out_margins(folded, 1, [1, 5], [1, 20], [0.1], 32, pooled=pooled)
        for pooled in (False, True)
    )
    group_columns = ["max_depth", "n_trees"]
    assert values(roc_auc_of_counts(pooled_df, group_columns)) == values(
        roc_auc_of_counts(unpooled_df, group_columns)
    )
    assert pooled_df.count() < unpooled_df.count() / 2


def test_scores_are_unchanged_when_fold_exceeds_task_limit(folded, monkeypatch):
    single_task_df = held_out_margins(folded, 1, [2], [3], [0.1], 32)
    monkeypatch.setattr(boosting, "TASK_CELLS", 100)
    assert_tables_equal(
        held_out_margins(folded, 1, [2], [3], [0.1], 32), single_task_df
    )


@pytest.mark.parametrize("n_bins", [5, 32, 300, 5_000])
def test_boosted_tree_matches_brute_force_tree(n_bins):
    rng = np.random.default_rng(n_bins)
    bins = rng.integers(0, n_bins, (5, 120))
    weight = rng.integers(1, 999, 120)
    n_positive = rng.binomial(weight, rng.random(120))
    residual = 2 * n_positive - weight
    expected = np.zeros(120)

    def score_split(children):
        return sum(
            residual[child].sum() ** 2 / weight[child].sum() for child in children
        )

    def grow_tree(indices, depth):
        expected[indices] = residual[indices].sum() / weight[indices].sum()
        left_masks = [
            feature <= threshold
            for feature in bins[:, indices]
            for threshold in np.unique(feature)[:-1]
        ]
        if depth and left_masks:
            for child in max(
                ((indices[mask], indices[~mask]) for mask in left_masks),
                key=score_split,
            ):
                grow_tree(child, depth - 1)

    grow_tree(np.arange(120), 6)
    cells = dict(zip(BIN_COLUMNS, bins)) | {
        "n_train": weight,
        "n_train_positive": n_positive,
    }
    assert (
        next(staged_margins(pa.table(cells), 6, 0.1, 1)).tolist() == expected.tolist()
    )
