"""Cross-validated hyperparameter search.

Each search takes the training rows only, scores all its candidates on the same stratified folds,
and returns one record per candidate with its score and ``rank``.
"""

import random
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import N_TREES, SEED
from siltwind.ml import models
from siltwind.ml.boosting import held_out_margins
from siltwind.ml.metrics import accuracy, roc_auc_of_counts
from siltwind.ml.models import MAX_TREE_DEPTH, ENSEMBLE_BINS, TREE_BINS, Forest
from siltwind.ml.splits import train_validation_splits, ticket, with_folds
from siltwind.ml.stored import StoredForests
from siltwind.schemas import MEASURES
from siltwind.session import run_concurrently
from siltwind.storage.scratch import materialize


@dataclass(frozen=True)
class ForestGrid:
    """Random forest parameter grid. Feature counts outside 1 to 5 are reported as invalid."""

    max_depths: Sequence[int] = range(10, 15)
    max_features: Sequence[int] = range(0, 5)
    n_trees: int = N_TREES
    n_bins: int = ENSEMBLE_BINS

    def forest(self, max_depth: int, max_features: int, seed: int) -> Forest:
        """Build the forest configuration for one grid point."""
        return Forest(
            max_depth, max_features, self.n_trees, n_bins=self.n_bins, seed=seed
        )


@dataclass(frozen=True)
class BoostingGrid:
    """Boosting parameter grid. Each model trains on all rows, or on a sample of ``fit_rows``."""

    max_depths: Sequence[int] = range(2, 10)
    n_trees: Sequence[int] = (60, 100, 140, 180)
    learning_rates: Sequence[float] = (0.1, 0.01, 0.05)
    n_bins: int = ENSEMBLE_BINS
    fit_rows: int | None = None


@dataclass(frozen=True)
class TreeParamRanges:
    """Random search space for a single decision tree."""

    max_depth: Sequence[int] = (3, 5, 10, 15)
    max_features: Sequence[int] = range(1, 3)
    min_samples_leaf: Sequence[int] = range(1, 9)
    criterion: Sequence[str] = ("gini", "entropy")

    def draw(self, n_draws: int, seed: int, n_bins: int = TREE_BINS) -> list[Forest]:
        """Sample every parameter uniformly and independently, ``n_draws`` times."""
        rng = random.Random(seed)
        ranges = vars(self).items()
        samples = [
            {name: rng.choice(values) for name, values in ranges}
            for _ in range(n_draws)
        ]
        return [
            Forest.single_tree(**params, n_bins=n_bins, seed=seed) for params in samples
        ]


def search_forests(
    train_df: DataFrame,
    grid: ForestGrid = ForestGrid(),
    n_folds: int = 10,
    seed: int = SEED,
) -> list[dict]:
    """Rank forests by ``mean_accuracy``, breaking ties by lower depth, then fewer features."""
    depths = sorted(
        {depth for depth in grid.max_depths if 1 <= depth <= MAX_TREE_DEPTH}
    )
    feature_counts = sorted({n for n in grid.max_features if 1 <= n <= len(MEASURES)})
    if not depths or not feature_counts:
        raise ValueError(f"{grid} has no valid candidate")
    folds_df = materialize(_with_shuffled_folds(train_df, n_folds, seed), "folds")
    fit_dfs, validation_dfs = zip(*train_validation_splits(folds_df, n_folds))
    forests = StoredForests.fit(
        fit_dfs, [grid.forest(depths[-1], n, seed) for n in feature_counts]
    )
    scores = accuracy(
        forests.predict(validation_dfs, depths), ["part", "forest", "max_depth"]
    )
    accuracies = defaultdict(list)
    for score in sorted(scores.collect()):
        accuracies[feature_counts[score.forest], score.max_depth].append(score.accuracy)

    candidates = []
    for depth, n_features in product(grid.max_depths, grid.max_features):
        candidate = {
            "max_depth": depth,
            "max_features": n_features,
            "status": "invalid",
        }
        if depth in depths and n_features in feature_counts:
            fold_scores = accuracies[n_features, depth]
            candidate |= {
                "status": "ok",
                "fold_accuracy": fold_scores,
                "mean_accuracy": fmean(fold_scores),
            }
        candidates.append(candidate)
    return _rank_candidates(candidates, "mean_accuracy", "max_depth", "max_features")


def search_trees(
    train_df: DataFrame, trees: Sequence[Forest], n_folds: int = 5, seed: int = SEED
) -> list[dict]:
    """Rank single trees by ``mean_accuracy``, breaking ties by the lower ``draw`` number."""

    def score_fold(
        tree: Forest, fit_df: DataFrame, validation_df: DataFrame
    ) -> float | None:
        model = models.fit_prepared(tree.estimator(), fit_df)
        predictions = models.predict(model, validation_df.drop("features"))
        return predictions.agg(
            F.avg((F.col("label") == F.col("prediction")).cast("int"))
        ).first()[0]

    with models.prepared(_with_shuffled_folds(train_df, n_folds, seed)) as folds_df:
        jobs = [
            partial(score_fold, tree, *split)
            for tree, split in product(
                trees, train_validation_splits(folds_df, n_folds)
            )
        ]
        scores = run_concurrently(train_df.sparkSession, jobs, models.PARALLEL_FITS)
    means = [
        fmean(s for s in fold_scores if s is not None)
        for fold_scores in batched(scores, n_folds)
    ]
    candidates = [
        {"draw": i + 1, **asdict(tree), "mean_accuracy": means[i]}
        for i, tree in enumerate(trees)
    ]
    return _rank_candidates(candidates, "mean_accuracy", "draw")


def search_boosting(
    train_df: DataFrame,
    grid: BoostingGrid = BoostingGrid(),
    n_folds: int = 10,
    seed: int = SEED,
) -> list[dict]:
    """Rank boosted ensembles by ``mean_auc``, then by lower depth, tree count and learning rate.

    ROC AUC is undefined for a fold that lacks one class, so such folds are excluded from the mean.
    """
    param_names = ("max_depth", "n_trees", "learning_rate")
    param_values = [
        sorted(set(values))
        for values in (grid.max_depths, grid.n_trees, grid.learning_rates)
    ]
    folds_df = materialize(_with_shuffled_folds(train_df, n_folds, seed), "folds")
    counts = held_out_margins(
        folds_df, n_folds, *param_values, grid.n_bins, grid.fit_rows, pooled=True
    )
    auc_by_params = roc_auc_of_counts(counts, [*param_names, "fold"]).groupBy(
        *param_names
    )
    candidates = [
        row.asDict()
        for row in auc_by_params.agg(F.avg("auc").alias("mean_auc")).collect()
    ]
    return _rank_candidates(candidates, "mean_auc", *param_names)


def get_best_candidate(candidates: Sequence[dict]) -> dict:
    """Return the top-ranked candidate."""
    return next(candidate for candidate in candidates if candidate.get("rank") == 1)


def _with_shuffled_folds(train_df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    if train_df.isEmpty():
        raise ValueError(
            "there are no training rows with all five features to search on"
        )
    return with_folds(train_df, n_folds, [ticket(seed)])


def _rank_candidates(
    candidates: list[dict], score: str, *tie_breakers: str
) -> list[dict]:
    def sort_key(candidate: dict) -> tuple:
        return -(candidate[score] or 0), *(candidate[name] for name in tie_breakers)

    scored = (candidate for candidate in candidates if score in candidate)
    for rank, candidate in enumerate(sorted(scored, key=sort_key), start=1):
        candidate["rank"] = rank
    return candidates
