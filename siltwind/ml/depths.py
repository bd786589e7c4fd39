"""Score MLlib forests at multiple maximum depths with a single fit per forest.

Trees are built top-down, so the forest MLlib would fit at a smaller depth is a truncation of the
deepest one. Each fitted forest's nodes are stored as a table, from which Spark derives every leaf's
probability at each depth. Rows are then joined to their leaves.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.functions.labels import predicted_label
from siltwind.ml.models import PARALLEL_FITS, Forest, fit_prepared
from siltwind.ml.nodes import probabilities_by_max_depth
from siltwind.ml.stored import VOTE_SCALE
from siltwind.operators.partitioning import repartition_and_group
from siltwind.schemas import BIGINT, INT, record
from siltwind.session import run_concurrently
from siltwind.storage.scratch import scoped_scratch_path

NODE_COLUMNS = ("leftChild", "rightChild", "prediction", "share")


@dataclass(frozen=True)
class Trial:
    """Forest hyperparameters, training data from ``models.prepared``, and the rows to score."""

    forest: Forest
    train: DataFrame
    scored: DataFrame


def predict_by_depth(
    trials: Sequence[Trial],
    depths: Sequence[int],
    key_cols: Sequence[str] = ("sample_id", "label"),
) -> DataFrame:
    """Return ``probability`` and ``prediction`` per ``trial``, scored row and ``max_depth``.

    Trials are numbered from 0 and fitted concurrently. ``key_cols`` must uniquely identify a row.
    """
    spark, depths = trials[0].train.sparkSession, sorted(set(depths))
    scratch_dir = scoped_scratch_path(spark, "trials")

    def run_trial(trial_id: int, trial: Trial) -> None:
        model = fit_prepared(
            replace(trial.forest, max_depth=depths[-1]).estimator(), trial.train
        )
        model.stages[-1].setLeafCol("leaves").save(
            f"{scratch_dir}/forests/trial={trial_id}"
        )
        leaves_df = model.transform(trial.scored.drop("features"))
        leaves_df = leaves_df.select(
            *key_cols, vector_to_array("leaves").cast("array<int>").alias("leaves")
        )
        leaves_df.write.parquet(f"{scratch_dir}/leaves/trial={trial_id}")

    run_concurrently(
        spark, [partial(run_trial, *args) for args in enumerate(trials)], PARALLEL_FITS
    )

    trial_col = F.regexp_extract("_metadata.file_path", r"trial=(\d+)/data/", 1).cast(
        "int"
    )
    nodes_df = spark.read.parquet(f"{scratch_dir}/forests/*/data")
    nodes_df = nodes_df.select(
        trial_col.alias("trial"), F.col("treeID").alias("tree"), "nodeData.*"
    )
    votes_df = (
        spark.read.parquet(f"{scratch_dir}/leaves")
        .select("trial", *key_cols, F.posexplode("leaves").alias("tree", "leaf"))
        .join(
            _leaf_probabilities(nodes_df, depths).hint("shuffle_hash"),
            ["trial", "tree", "leaf"],
        )
    )
    mean_probabilities = [
        F.sum(f"share_{depth}") / (F.count("*") * VOTE_SCALE) for depth in depths
    ]
    return (
        votes_df.groupBy("trial", *key_cols)
        .agg(
            F.map_from_arrays(F.lit(depths), F.array(*mean_probabilities)).alias(
                "means"
            )
        )
        .select(
            "trial", *key_cols, F.explode("means").alias("max_depth", "probability")
        )
        .withColumn("prediction", predicted_label(F.col("probability")))
    )


def _leaf_probabilities(nodes_df: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Return each leaf's positive-class probability at each depth, scaled by ``VOTE_SCALE``.

    Leaves are numbered from left to right within each tree.
    """
    positives = F.get("impurityStats", 1)
    negatives = F.get("impurityStats", 0)
    probability = F.coalesce(F.try_divide(positives, negatives + positives), F.lit(0.0))
    nodes_df = nodes_df.withColumn(
        "share", F.rint(probability * VOTE_SCALE).cast("long")
    )
    nodes_df = nodes_df.select("trial", "tree", "id", *NODE_COLUMNS)

    def extract_leaves(key: tuple, tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        left_child, *other_columns = (tree[name].to_numpy() for name in NODE_COLUMNS)
        depth_probabilities = zip(
            depths, probabilities_by_max_depth(left_child, *other_columns, depths)
        )
        probabilities = {
            f"share_{depth}": values[left_child < 0]
            for depth, values in depth_probabilities
        }
        n_leaves = (len(tree) + 1) // 2
        ids = {
            name: pa.repeat(value, n_leaves)
            for name, value in zip(("trial", "tree"), key)
        }
        return pa.table(
            {**ids, "leaf": np.arange(n_leaves, dtype=np.int32), **probabilities}
        )

    leaf_schema = record(
        trial=INT, tree=INT, leaf=INT, **{f"share_{depth}": BIGINT for depth in depths}
    )
    return repartition_and_group(nodes_df, ["trial", "tree"]).applyInArrow(
        extract_leaves, leaf_schema
    )
