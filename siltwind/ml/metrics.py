"""Exact measures of a classifier's quality, as aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.functions.numbers import finite_or_null
from siltwind.ml.splits import LABELS, SPLITS
from siltwind.operators.ordering import with_preceding_aggregates
from siltwind.storage.scratch import materialize


def accuracy(predicted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: rows, positives, correct predictions and their share. No prediction is wrong."""
    return (
        predicted.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
            F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    )


def confusion_counts() -> list[Column]:
    """The aggregates ``tp``, ``fp``, ``fn``, ``tn`` and ``accuracy`` over predicted rows."""
    label = F.col("label")
    prediction = F.col("prediction")
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = (
        F.count_if((label == truth) & (prediction == guess)).alias(name)
        for name, (truth, guess) in cells.items()
    )
    return [*counts, F.avg((label == prediction).cast("int")).alias("accuracy")]


def with_fold_summary(folds: DataFrame) -> DataFrame:
    """Add to the one row per fold their ``mean_accuracy`` and, as ``spread``, two deviations."""
    return folds.agg(
        F.collect_list(F.struct(*folds.columns)).alias("folds"),
        F.avg("accuracy").alias("mean_accuracy"),
        (2 * F.stddev_pop("accuracy")).alias("spread"),
    ).select(F.inline("folds"), "mean_accuracy", "spread")


def confusion_matrix(predicted: DataFrame) -> DataFrame:
    """All four cells of true by predicted class, empty ones included, with the label's total."""

    def cell(label: int, prediction: int) -> Column:
        of_label = F.col("label") == label
        return F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.count_if(of_label & (F.col("prediction") == prediction)).alias("n"),
            F.count_if(of_label).alias("n_label"),
        )

    return _aggregate_to_rows(
        predicted, [cell(label, guess) for label in LABELS for guess in LABELS]
    )


def class_balance(rows: DataFrame) -> DataFrame:
    """Each label's count in both splits, with the split's size and its share of positives."""

    def cell(split: str, label: int) -> Column:
        in_split = F.col("split") == split
        return F.struct(
            F.lit(split).alias("split"),
            F.lit(label).alias("label"),
            F.count_if(in_split & (F.col("label") == label)).alias("n"),
            F.count_if(in_split).alias("split_rows"),
            F.avg(F.when(in_split, F.col("label"))).alias("positive_rate"),
        )

    return _aggregate_to_rows(
        rows, [cell(split, label) for split in SPLITS for label in LABELS]
    )


def score_counts(
    rows: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Positives and negatives per group and distinct ``score``; other than finite ones count 0."""
    value = finite_or_null(F.col(score))
    return rows.groupBy(*by, value.alias("score")).agg(
        F.count_if(value.isNotNull() & (F.col(label) == 1)).alias("n_positive"),
        F.count_if(value.isNotNull() & (F.col(label) == 0)).alias("n_negative"),
    )


def roc_auc(
    rows: DataFrame, score: str, label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Each group's exact area under the ROC curve; null if it lacks either class."""
    return roc_auc_of_counts(score_counts(rows, score, label, by), by)


def roc_auc_of_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ROC area from ``score_counts``, without forming any pair.

    A positive row wins against the negatives with lower scores, and half against those it ties.
    """
    negatives = F.col("n_negative")
    ranked = with_preceding_aggregates(
        materialize(counts, "scores"), ["score"], by, {"lower": negatives}
    )
    wins = F.sum(F.col("n_positive") * (F.col("lower") + negatives / 2))
    return ranked.groupBy(*by).agg(
        F.sum("n_positive").alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        F.try_divide(wins, F.sum("n_positive").cast("double") * F.sum(negatives)).alias(
            "auc"
        ),
    )


def threshold_metrics(rows: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Confusion counts and rates of predicting 1 from each distinct score (``threshold``) up."""
    counts = score_counts(rows, score, label).filter(F.col("score").isNotNull())
    counts = materialize(counts, "scores")
    sizes = counts.agg(F.sum("n_positive"), F.sum("n_negative")).first()
    positives, negatives = (F.lit(size).cast("bigint") for size in sizes)
    below = {"fn": F.col("n_positive"), "tn": F.col("n_negative")}
    tp = positives - F.col("fn")
    fp = negatives - F.col("tn")
    return with_preceding_aggregates(counts, ["score"], totals=below).select(
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        "fn",
        "tn",
        ((tp + F.col("tn")) / (positives + negatives)).alias("accuracy"),
        F.try_divide(tp, positives).alias("tpr"),
        F.try_divide(fp, negatives).alias("fpr"),
    )


def _aggregate_to_rows(rows: DataFrame, aggregates: list[Column]) -> DataFrame:
    """One row per struct of aggregates, even if there is nothing to aggregate."""
    return rows.agg(F.array(*aggregates).alias("cells")).select(F.inline("cells"))
