"""Tune, save, evaluate and apply exceedance models."""

import logging
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.defaults import SEED
from siltwind.ml import models, search
from siltwind.ml.datasets import report_incomplete
from siltwind.ml.metrics import accuracy, confusion_matrix
from siltwind.ml.models import TREE_BINS, Forest
from siltwind.ml.neighbors import nearest_train_row
from siltwind.ml.search import BoostingGrid, ForestGrid, TreeParamRanges
from siltwind.ml.splits import SPLITS, train_rows
from siltwind.operators.daily import daily_weather
from siltwind.schemas import (
    BOOSTING_SEARCH,
    DAILY_SCORES,
    FOREST_SEARCH,
    MEASURES,
    SPLIT_SETS,
    TREE_SEARCH,
)
from siltwind.session import run_concurrently
from siltwind.storage import files
from siltwind.storage.scratch import materialize
from siltwind.storage.tables import Table, create_small_dataframe

log = logging.getLogger(__name__)


def train_model(
    dataset: DataFrame,
    model_folder: str,
    grid: ForestGrid = ForestGrid(),
    n_folds: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Grid-search random forests, refit the best on the full training set, and save it.

    Overwrites ``model_folder`` with the model, its hyperparameters and its score. The test set is
    not used. Returns one row per candidate, including invalid ones.
    """
    spark = dataset.sparkSession
    train = train_rows(dataset)
    candidates, model = _fit_best_forest(train, grid, n_folds, seed)
    fixed_params = {"n_trees": grid.n_trees, "n_bins": grid.n_bins, "seed": seed}
    models.save_model(
        spark, model, model_folder, search.get_best_candidate(candidates) | fixed_params
    )
    return create_small_dataframe(spark, candidates, FOREST_SEARCH)


def evaluate_model(
    spark: SparkSession, model_folder: str, dataset_folder: str
) -> DataFrame:
    """Return the saved model's accuracy on the stored training and test sets, without refitting."""
    model = models.load_model(spark, model_folder)
    table = Table(spark, dataset_folder, SPLIT_SETS)
    folder = table.folder() if table.exists() else dataset_folder
    for split in SPLITS:
        files.require_path(spark, f"{folder}/split={split}", f"{split} set")
    return accuracy(models.predict(model, table.read()), ["split"])


def compare_models(dataset: DataFrame) -> DataFrame:
    """Compare train and test accuracy of decision tree, 1-NN, random forest and boosting models.

    The models are fitted concurrently, since boosting's many small jobs leave most cores idle.
    """
    df = dataset.select("sample_id", "split", "label", *MEASURES)
    train = train_rows(df)
    predict_fns = {
        "tree": lambda: models.predict(models.fit_tree(train), df),
        "knn": lambda: nearest_train_row(df),
        "forest": lambda: models.predict(models.fit_forest(train, as_table=True), df),
        "boosting": lambda: models.predict(models.fit_boosting(train), df),
    }
    predictions = (
        predicted.select(F.lit(name).alias("model"), "split", "label", "prediction")
        for name, predicted in zip(
            predict_fns, run_concurrently(dataset.sparkSession, predict_fns.values())
        )
    )
    return accuracy(reduce(DataFrame.unionByName, predictions), ["model", "split"])


def tune_tree(
    dataset: DataFrame,
    ranges: TreeParamRanges = TreeParamRanges(),
    n_draws: int = 10,
    n_folds: int = 5,
    seed: int = SEED,
    n_bins: int = TREE_BINS,
) -> DataFrame:
    """Tune a decision tree by random search on the training set.

    Refits the best candidate and reports its train and test accuracy.
    """
    draws = ranges.draw(n_draws, seed, n_bins)
    candidates, model = _fit_best_tree(train_rows(dataset), draws, n_folds, seed)
    for scores in accuracy(models.predict(model, dataset), ["split"]).collect():
        search.get_best_candidate(candidates)[
            f"{scores.split}_accuracy"
        ] = scores.accuracy
    return create_small_dataframe(dataset.sparkSession, candidates, TREE_SEARCH)


def evaluate_tuned_models(
    dataset: DataFrame,
    ranges: TreeParamRanges = TreeParamRanges(),
    n_draws: int = 10,
    tree_folds: int = 5,
    grid: ForestGrid = ForestGrid(max_features=range(1, 6)),
    forest_folds: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Tune a tree and a forest on the training set, and evaluate the best of each on the test set.

    Returns the four confusion matrix cells for each ``model``, with its hyperparameters and score.
    The searches run concurrently, since the tree search's many small jobs leave cores idle.
    """
    train = train_rows(dataset)
    test = dataset.filter(F.col("split") == "test")
    searches = {
        "tree": partial(
            _fit_best_tree, train, ranges.draw(n_draws, seed), tree_folds, seed
        ),
        "forest": partial(_fit_best_forest, train, grid, forest_folds, seed),
    }
    search_results = zip(
        searches, run_concurrently(dataset.sparkSession, searches.values())
    )

    def evaluate(name: str, candidates: list[dict], model: PipelineModel) -> DataFrame:
        best = search.get_best_candidate(candidates)
        matrix = confusion_matrix(models.predict(model, test))
        best_cols = (
            F.lit(best[c]).alias(c)
            for c in ("max_depth", "max_features", "mean_accuracy")
        )
        return matrix.select(F.lit(name).alias("model"), "*", *best_cols)

    return reduce(
        DataFrame.union, (evaluate(name, *result) for name, result in search_results)
    )


def tune_boosting(
    dataset: DataFrame,
    grid: BoostingGrid = BoostingGrid(),
    n_folds: int = 10,
    seed: int = SEED,
    model_folder: str | None = None,
) -> DataFrame:
    """Tune boosted trees by grid search on the training set.

    Refits the best candidate and reports its train and test accuracy. If ``model_folder`` is set,
    the refitted model overwrites the one saved there.
    """
    train = train_rows(dataset)
    candidates = search.search_boosting(train, grid, n_folds, seed)
    best = search.get_best_candidate(candidates)
    model = models.fit_boosting(
        train,
        best["max_depth"],
        best["n_trees"],
        best["learning_rate"],
        grid.n_bins,
        seed,
    )
    for scores in accuracy(models.predict(model, dataset), ["split"]).collect():
        best[f"{scores.split}_accuracy"] = scores.accuracy
    if model_folder:
        models.save_model(dataset.sparkSession, model, model_folder, best)
    return create_small_dataframe(
        dataset.sparkSession, _with_train_size(candidates, train), BOOSTING_SEARCH
    )


def predict_days(readings: DataFrame, model_folder: str) -> DataFrame:
    """Predict exceedance with the saved model for every station-day that has readings."""
    model = models.load_model(readings.sparkSession, model_folder)
    days = materialize(daily_weather(readings), "days")
    report_incomplete(days, "station-days")
    return models.predict(model, days).select(*DAILY_SCORES.names)


def _fit_best_forest(
    train: DataFrame, grid: ForestGrid, n_folds: int, seed: int
) -> tuple[list[dict], PipelineModel]:
    candidates = _with_train_size(
        search.search_forests(train, grid, n_folds, seed), train
    )
    best = search.get_best_candidate(candidates)
    log.info("best of %d forests: %s", len(candidates), best)
    forest_params = grid.forest(best["max_depth"], best["max_features"], seed)
    return candidates, models.fit_forest(train, forest_params)


def _fit_best_tree(
    train: DataFrame, draws: list[Forest], n_folds: int, seed: int
) -> tuple[list[dict], PipelineModel]:
    candidates = _with_train_size(
        search.search_trees(train, draws, n_folds, seed), train
    )
    return candidates, models.fit_forest(
        train, draws[search.get_best_candidate(candidates)["draw"] - 1]
    )


def _with_train_size(candidates: list[dict], train: DataFrame) -> list[dict]:
    n_train = train.count()
    return [candidate | {"n_train": n_train} for candidate in candidates]
