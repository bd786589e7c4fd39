"""Fit, score, save and load MLlib classifiers for PM10 exceedance.

Every model that can be saved is a ``PipelineModel`` that takes the five measure columns as input,
so the feature order is stored with the model.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.defaults import N_TREES, SEED
from siltwind.functions.labels import has_all_measures, predicted_label
from siltwind.ml.bins import BIN_COLUMNS, fit_equal_frequency_bins
from siltwind.ml.stored import MAX_TREE_DEPTH, StoredForests
from siltwind.operators.partitioning import spread
from siltwind.schemas import DOUBLE, INT, MEASURES, STRING, record
from siltwind.session import run_concurrently
from siltwind.storage import files, versions
from siltwind.storage.scratch import materialize
from siltwind.storage.tables import create_small_dataframe

SQRT_FEATURES = math.isqrt(len(MEASURES))

# Default number of split candidates per feature. Ensembles average out the error of coarse splits.
ENSEMBLE_BINS = 32
TREE_BINS = 256

# Each partition sends statistics for every node and a result to the driver for every level. To limit
# this overhead, beyond a few partitions, increase partition size before partition count.
ROWS_PER_PARTITION = 50_000
SMALL_FIT_PARTITIONS = 6
MOST_PARTITION_ROWS = 500_000

PARALLEL_FITS = 8
TREES_PER_SUBFOREST = 13

# MLlib adds the partition index to the seed, so subforest seeds must be far apart to avoid overlap.
SUBFOREST_SEED_STEP = 1_000_003

# Declare both classes so that a model fitted on single-class data still outputs two probabilities.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

IMPORTANCES = record(feature=STRING, importance=DOUBLE, rank=INT)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. A single tree trains on all rows, without bootstrapping.

    A feature with at most ``n_bins`` distinct values can be split between any two of them.
    """

    max_depth: int = MAX_TREE_DEPTH
    max_features: int = SQRT_FEATURES
    n_trees: int = N_TREES
    min_samples_leaf: int = 1
    criterion: str = "gini"
    n_bins: int = ENSEMBLE_BINS
    seed: int = SEED

    @classmethod
    def single_tree(cls, **overrides) -> "Forest":
        """Return parameters for a single tree, defaulting to all features and fine-grained bins."""
        return cls(
            **{"max_features": len(MEASURES), "n_trees": 1, "n_bins": TREE_BINS}
            | overrides
        )

    def groves(self) -> list["Forest"]:
        """Split this forest into subforests of roughly equal size, each with its own seed."""
        n_subforests = math.ceil(self.n_trees / TREES_PER_SUBFOREST)
        sizes = (
            len(range(start, self.n_trees, n_subforests))
            for start in range(n_subforests)
        )
        return [
            replace(self, n_trees=size, seed=self.seed + i * SUBFOREST_SEED_STEP)
            for i, size in enumerate(sizes)
        ]

    def estimator(self) -> RandomForestClassifier:
        """Build the MLlib estimator for these parameters."""
        return RandomForestClassifier(
            numTrees=self.n_trees,
            bootstrap=self.n_trees > 1,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(self.max_features),
            minInstancesPerNode=self.min_samples_leaf,
            impurity=self.criterion,
            maxBins=self.n_bins,
            cacheNodeIds=self.n_trees > 1,
            seed=self.seed,
        )


@contextmanager
def prepared(
    rows: DataFrame,
    features: Sequence[str] = MEASURES,
    keys: Sequence[str] = ("sample_id",),
) -> Iterator[DataFrame]:
    """Yield the rows with a ``features`` vector, persisted for reuse across fits.

    MLlib's random sampling depends on partitioning, so rows are partitioned deterministically,
    regardless of file layout or cluster size. Sorting by feature improves CPU cache locality.
    """
    n_rows = rows.count()
    if n_rows == 0:
        raise ValueError("there are no rows with all five features to fit a model on")
    min_partitions = min(math.ceil(n_rows / ROWS_PER_PARTITION), SMALL_FIT_PARTITIONS)
    partitioned_df = rows.repartition(
        max(min_partitions, math.ceil(n_rows / MOST_PARTITION_ROWS)), *keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *features[::-1], *keys
    ).withMetadata("label", BINARY_LABEL_METADATA)
    assembled_df = _build_assembler(features).transform(sorted_df).persist()
    try:
        assembled_df.count()
        yield assembled_df
    finally:
        assembled_df.unpersist()


def fit_prepared(
    estimator: Estimator, rows: DataFrame, features: Sequence[str] = MEASURES
) -> PipelineModel:
    """Fit the estimator on the output of ``prepared``, or a subset of it."""
    model = estimator.setPredictionCol("").setRawPredictionCol("").fit(rows)
    return PipelineModel([_build_assembler(features), model])


def fit_forest(
    rows: DataFrame, forest: Forest = Forest(), as_table: bool = False
) -> PipelineModel | StoredForests:
    """Fit a random forest, by default with 100 trees and MLlib's maximum depth.

    MLlib schedules a fit's nodes in a single thread, leaving most cores idle for deep trees. Trees
    are independent, so subforests are fitted concurrently and then merged into one model.

    That model is held on the driver, and deep trees grow with the training data. ``as_table`` stores
    the nodes in scratch space instead. Such a forest supports prediction and feature importances,
    but cannot be saved.
    """
    if as_table:
        return StoredForests.fit([rows], [forest])
    spark = rows.sparkSession
    with prepared(rows) as train_df:
        jobs = [
            partial(fit_prepared, subforest.estimator(), train_df)
            for subforest in forest.groves()
        ]
        subforests = [
            model.stages[-1] for model in run_concurrently(spark, jobs, PARALLEL_FITS)
        ]
    return PipelineModel(
        [_build_assembler(MEASURES), _merge_forests(spark, subforests)]
    )


def fit_tree(
    rows: DataFrame, max_depth: int = 3, n_bins: int = TREE_BINS
) -> PipelineModel:
    """Fit a single decision tree using Gini impurity."""
    return fit_forest(rows, Forest.single_tree(max_depth=max_depth, n_bins=n_bins))


def fit_boosting(
    rows: DataFrame,
    max_depth: int = 2,
    n_trees: int = N_TREES,
    learning_rate: float = 0.1,
    n_bins: int = ENSEMBLE_BINS,
    seed: int = SEED,
) -> PipelineModel:
    """Fit gradient-boosted trees with logistic loss.

    Boosting makes hundreds of passes, so the input is pre-aggregated to one weighted row per bin
    combination and label.
    """
    bucketizer = fit_equal_frequency_bins(rows, n_bins)
    counts_df = bucketizer.transform(rows).groupBy(*BIN_COLUMNS, "label").count()
    estimator = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        maxBins=n_bins,
        weightCol="count",
        seed=seed,
    )
    # Strip the metadata so that the trees treat bins as ordered values rather than categories.
    ordinal_cols = (F.col(name).alias(name, metadata={}) for name in BIN_COLUMNS)
    counts_df = materialize(
        counts_df.select(*ordinal_cols, "label", "count"), "weighted-cells"
    )
    with prepared(counts_df, BIN_COLUMNS, [*BIN_COLUMNS, "label"]) as train_df:
        return PipelineModel(
            [bucketizer, *fit_prepared(estimator, train_df, BIN_COLUMNS).stages]
        )


def predict(model: PipelineModel | StoredForests, rows: DataFrame) -> DataFrame:
    """Add exceedance ``probability`` and ``prediction`` columns; null if a feature is missing."""
    if isinstance(model, StoredForests):
        return model.predict([rows]).select(*rows.columns, "probability", "prediction")
    probability = F.when(has_all_measures(), vector_to_array(F.col("probability"))[1])
    return (
        model.transform(spread(rows))
        # Use explode as an optimizer barrier so the model runs once per row, not once per reference.
        .withColumn("probability", F.explode(F.array(probability)))
        .withColumn("prediction", predicted_label(F.col("probability")))
        .drop("features", *BIN_COLUMNS)
    )


def feature_importances(
    spark: SparkSession, model: PipelineModel | StoredForests
) -> DataFrame:
    """Return each feature's importance (normalized impurity decrease), ranked from 1."""
    if isinstance(model, StoredForests):
        importances = zip(MEASURES, model.importances())
    else:
        importances = zip(
            MEASURES, model.stages[-1].featureImportances.toArray().tolist()
        )
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
    rows = [
        {"feature": feature, "importance": importance, "rank": rank}
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(spark, rows, IMPORTANCES)


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    folder: str,
    details: Mapping | None = None,
) -> None:
    """Save a new model version in ``folder``. The previous one is served until the save completes."""
    version_path = versions.get_next_version_path(spark, folder)
    model.save(f"{version_path}/pipeline")
    metadata_json = json.dumps({"features": MEASURES, **(details or {})}, indent=2)
    files.write_text(spark, f"{version_path}/details.json", metadata_json)
    files.write_text(spark, f"{version_path}/{files.SUCCESS_MARKER}", "")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version. Raises ``MissingInputError`` if no save has completed."""
    return PipelineModel.load(
        f"{versions.get_latest_version_path(spark, folder, 'model')}/pipeline"
    )


def load_model_metadata(spark: SparkSession, folder: str) -> dict:
    """Load the feature order, parameters and score saved with the model."""
    version_path = versions.get_latest_version_path(spark, folder, "model")
    return json.loads(files.read_text(spark, f"{version_path}/details.json"))


def _merge_forests(
    spark: SparkSession, groves: Sequence[RandomForestClassificationModel]
) -> RandomForestClassificationModel:
    """Merge subforests into one MLlib forest. Uses Py4J because the constructor is JVM-only."""
    jvm_package = spark._jvm.org.apache.spark.ml.classification
    first_java_model = groves[0]._java_obj
    trees = [tree for subforest in groves for tree in subforest._java_obj.trees()]
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(
        jvm_package.DecisionTreeClassificationModel, len(trees)
    )
    for i, tree in enumerate(trees):
        java_trees[i] = tree
    merged_java_model = jvm_package.RandomForestClassificationModel(
        first_java_model.uid(),
        java_trees,
        first_java_model.numFeatures(),
        first_java_model.numClasses(),
    )
    forest = groves[0]._copyValues(RandomForestClassificationModel(merged_java_model))
    return forest._set(numTrees=len(trees))


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[*features], outputCol="features", handleInvalid="keep"
    )
