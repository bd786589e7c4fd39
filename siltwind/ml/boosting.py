"""Cross-validation scores for a hyperparameter grid of gradient-boosted trees.

Boosting is sequential, and MLlib runs a Spark job for every level of every tree: about 330,000
jobs for the default grid. Instead, Spark bins each fold's rows and aggregates them into cells
(distinct bin combinations), then fits each fold, depth and learning rate in a single task. The task
follows the ``GBTClassifier`` algorithm on the same bins, except for tie-breaking between splits.
Cost scales with non-empty cells rather than rows. Folds too large for one task fall back to MLlib.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.ml import models
from siltwind.ml.bins import BIN_COLUMNS, fit_equal_frequency_bins
from siltwind.ml.growth import Batches, downcast_unsigned
from siltwind.ml.metrics import score_counts
from siltwind.ml.splits import train_validation_splits, ticket
from siltwind.schemas import BIGINT, DOUBLE, INT, record
from siltwind.session import run_concurrently
from siltwind.storage.scratch import materialize

MARGIN_SCHEMA = record(
    fold=INT,
    max_depth=INT,
    n_trees=INT,
    learning_rate=DOUBLE,
    score=DOUBLE,
    n_positive=BIGINT,
    n_negative=BIGINT,
)

# Maximum number of cells for a fold to be fitted in a single task.
TASK_CELLS = 3_000_000

# Tie tolerance per training row, well above the floating-point error of a split's gain.
TOLERANCE_PER_ROW = 1e-11


def held_out_margins(
    df: DataFrame,
    n_folds: int,
    max_depths: Sequence[int],
    n_trees: Sequence[int],
    learning_rates: Sequence[float],
    n_bins: int,
    fit_rows: int | None = None,
    pooled: bool = False,
) -> DataFrame:
    """Count validation rows of each class per parameter combination, ``fold`` and ``score``.

    A smaller ensemble is a prefix of a larger one, so one fit covers all ensemble sizes.

    Args:
        fit_rows: if set, train on a sample of at most this many rows from the other folds.
        pooled: merge adjacent scores whose rows all share one class into the lowest of those
            scores. This produces far fewer rows and exactly the same ROC AUC.
    """
    param_grid = list(product(sorted(max_depths)[::-1], learning_rates))
    ensemble_sizes = set(n_trees)

    def prepare_fold(
        fold: int, train_df: DataFrame, validation_df: DataFrame
    ) -> tuple[bool, DataFrame]:
        if fit_rows is not None:
            train_df = materialize(
                train_df.orderBy(ticket(fold)).limit(fit_rows), "fit-rows"
            )
        cells = materialize(
            _count_fold_cells(train_df, validation_df, fold, n_bins), "fold-cells"
        )
        if (cells.agg(F.sum("n_cells")).first()[0] or 0) <= TASK_CELLS:
            return True, cells
        mllib_margin_dfs = (
            _margins_by_mllib(train_df, validation_df, depth, size, rate, n_bins)
            for (depth, rate), size in product(param_grid, ensemble_sizes)
        )
        return False, reduce(DataFrame.union, mllib_margin_dfs)

    def fit_and_score(group: pa.Table) -> pa.Table:
        fold, (depth, rate) = (
            group["fold"][0].as_py(),
            param_grid[group["setting"][0].as_py()],
        )
        chunks = [
            pa.table(pickle.loads(payload)) for payload in group["cells"].to_pylist()
        ]
        counts = pa.concat_tables(chunks, promote_options="permissive")
        counts = counts.sort_by([(name, "ascending") for name in BIN_COLUMNS])
        class_counts = np.array(
            [counts["n_positive"].to_numpy(), counts["n_negative"].to_numpy()], int
        )
        validation_idx = np.flatnonzero(class_counts.any(axis=0))
        results = []
        for size, margins in enumerate(
            staged_margins(counts, depth, rate, max(ensemble_sizes)), start=1
        ):
            if size in ensemble_sizes:
                scores, totals = _aggregate_by_score(
                    margins[validation_idx], class_counts[:, validation_idx], pooled
                )
                keys = [*np.int32([fold, depth, size]), float(rate)]
                columns = [
                    *(np.full(len(scores), key) for key in keys),
                    scores,
                    *totals,
                ]
                results.append(pa.table(columns, names=MARGIN_SCHEMA.names))
        return pa.concat_tables(results)

    jobs = [
        partial(prepare_fold, fold, *split)
        for fold, split in enumerate(train_validation_splits(df, n_folds))
    ]
    folds = run_concurrently(df.sparkSession, jobs)
    margin_dfs = [fold_df for fits_in_task, fold_df in folds if not fits_in_task]
    if cell_dfs := [fold_df for fits_in_task, fold_df in folds if fits_in_task]:
        margin_dfs.append(
            reduce(DataFrame.union, cell_dfs)
            .withColumn("setting", F.explode(F.lit(list(range(len(param_grid))))))
            .withColumn("task", F.col("setting") * n_folds + F.col("fold"))
            .repartitionById(len(param_grid) * n_folds, "task")
            .groupBy("task")
            .applyInArrow(fit_and_score, MARGIN_SCHEMA)
        )
    return reduce(DataFrame.union, margin_dfs)


def staged_margins(
    counts: pa.Table, max_depth: int, learning_rate: float, n_trees: int
) -> Iterator[np.ndarray]:
    """Yield every cell's margin (half the log-odds) after each boosting iteration."""
    bins = np.array([counts[name].to_numpy() for name in BIN_COLUMNS], np.intp)
    weight, positive = (
        np.asarray(counts[name], float) for name in ("n_train", "n_train_positive")
    )
    # The first tree fits -1/+1 labels with step size 1; later trees fit the negative loss gradient.
    builder = _HistogramTreeBuilder(bins, weight)
    margin = 0.0
    residual = 2 * positive - weight
    step_size = 1.0
    max_residual, scale = 4 * positive, 2 * weight
    for _ in range(n_trees):
        leaf_idx, leaf_values = builder.fit_tree(residual, max_depth)
        margin = (step_size * leaf_values)[leaf_idx] + margin
        yield margin
        residual = max_residual - (np.tanh(margin) + 1) * scale
        step_size = learning_rate


def _count_fold_cells(
    train_df: DataFrame, validation_df: DataFrame, fold: int, n_bins: int
) -> DataFrame:
    """Return pickled batches of train and validation counts per cell, fitting bins on train only."""

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            columns = {
                name: downcast_unsigned(np.asarray(batch[name], int))
                for name in batch.schema.names
            }
            yield pa.record_batch(
                {"n_cells": [len(batch)], "cells": [pickle.dumps(columns)]}
            )

    is_validation = F.col("fold") == fold
    is_positive = F.col("label") == 1
    binned_df = fit_equal_frequency_bins(train_df, n_bins).transform(
        train_df.union(validation_df)
    )
    counts_df = binned_df.groupBy(*BIN_COLUMNS).agg(
        F.count_if(~is_validation).alias("n_train"),
        F.count_if(~is_validation & is_positive).alias("n_train_positive"),
        F.count_if(is_validation & is_positive).alias("n_positive"),
        F.count_if(is_validation & ~is_positive).alias("n_negative"),
    )
    return counts_df.mapInArrow(
        serialize_batches, "n_cells long, cells binary"
    ).withColumn("fold", F.lit(fold))


def _margins_by_mllib(
    train_df: DataFrame,
    validation_df: DataFrame,
    depth: int,
    size: int,
    learning_rate: float,
    n_bins: int,
) -> DataFrame:
    """Compute ``held_out_margins`` for one parameter combination and fold with distributed MLlib."""
    predictions_df = models.predict(
        models.fit_boosting(train_df, depth, size, learning_rate, n_bins), validation_df
    )
    clip_bound = F.lit(float(np.nextafter(1, 0)))
    margin = F.atanh(
        F.greatest(-clip_bound, F.least(2 * F.col("probability") - 1, clip_bound))
    )
    counts_df = score_counts(
        predictions_df.withColumn("margin", margin), "margin", "label", ["fold"]
    )
    params = {
        "max_depth": depth,
        "n_trees": size,
        "learning_rate": float(learning_rate),
    }
    counts_df = counts_df.withColumns(
        {name: F.lit(value) for name, value in params.items()}
    )
    return materialize(counts_df.select(*MARGIN_SCHEMA.names), "margins")


def _aggregate_by_score(
    scores: np.ndarray, class_counts: np.ndarray, pooled: bool
) -> tuple:
    """Return the sorted distinct scores and the total count of each class per score."""
    order = scores.argsort()
    starts = np.flatnonzero(np.diff(scores[order], prepend=-np.inf))
    scores = scores[order[starts]]
    class_counts = np.add.reduceat(class_counts[:, order], starts, axis=1)
    if pooled:
        pure_class = np.sign(class_counts[0]) - np.sign(class_counts[1])
        starts = np.flatnonzero(
            (pure_class == 0) | (np.diff(pure_class, prepend=0) != 0)
        )
        scores = scores[starts]
        class_counts = np.add.reduceat(class_counts, starts, axis=1)
    return scores, class_counts


class _HistogramTreeBuilder:
    """Fits successive least-squares regression trees on a fold's cells.

    Histograms are complex arrays indexed by node, feature and bin. The real part holds weights and
    the imaginary part holds residuals.
    """

    def __init__(self, bins: np.ndarray, weight: np.ndarray):
        self.n_bins = int(bins.max()) + 1
        self.amounts = weight.astype(complex)
        self.rounding = TOLERANCE_PER_ROW * weight.sum()
        # Bit-pack each cell's bins into one code, with a guard bit above each bin to detect overflow.
        self.span = 1 << (self.n_bins - 1).bit_length()
        dtype = np.min_scalar_type(-((2 * self.span) ** len(bins)))
        self.shifts = (np.arange(len(bins)) * self.span.bit_length()).astype(dtype)
        self.codes = (bins.astype(dtype) << self.shifts[:, None]).sum(
            axis=0, dtype=dtype
        )
        self.overflows = (self.span << self.shifts).sum(dtype=dtype)
        # Pre-aggregate the root by bin combination in two feature groups: two passes instead of five.
        self.combinations = []
        for features in (slice(0, None, 2), slice(1, None, 2)):
            masked_codes = self.codes & ((self.span - 1) << self.shifts[features]).sum(
                dtype=dtype
            )
            _, first_idx, combination_idx = np.unique(
                masked_codes, return_index=True, return_inverse=True
            )
            self.combinations.append(
                (features, bins[features].take(first_idx, axis=1), combination_idx)
            )
        self.root = np.array(
            [[np.bincount(row, weight, self.n_bins) for row in bins]], complex
        )

    def fit_tree(
        self, residual: np.ndarray, max_depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit one tree and return each cell's leaf index and each leaf's mean residual.

        Uses histogram subtraction: only the lower-weight child of a split gets a new node and is
        aggregated. Its sibling reuses the parent's node and the remainder of its histogram.
        """
        self.amounts.imag = residual
        node_idx = np.zeros(len(residual), np.intp)
        histograms = self._root_sums(residual)
        for depth in range(1, max_depth + 1):
            offsets, is_tied = self._best_splits(histograms)
            if is_tied.any():
                # Recompute tied histograms so that subtraction rounding error never breaks a tie.
                tied_cells = np.flatnonzero(is_tied.take(node_idx))
                histogram_idx = (is_tied.cumsum() - 1)[node_idx[tied_cells]]
                histograms[is_tied] = self._sums(
                    tied_cells, histogram_idx, is_tied.sum()
                )
                offsets[is_tied], _ = self._best_splits(histograms[is_tied])
            is_split = offsets != 0
            offset_codes = (offsets[node_idx] if depth > 1 else offsets) + self.codes
            moved_cells = np.flatnonzero(offset_codes & self.overflows != 0)
            histogram_idx = (is_split.cumsum() - 1)[node_idx[moved_cells]]
            node_idx[moved_cells] = histogram_idx + len(histograms)
            if depth < max_depth:
                child_histograms = self._sums(
                    moved_cells, histogram_idx, is_split.sum()
                )
                histograms[is_split] -= child_histograms
                histograms = np.concatenate([histograms, child_histograms])
        totals = np.zeros(2 * len(histograms), complex)
        np.add.at(totals, node_idx, self.amounts)
        return node_idx, totals.imag / totals.real.clip(1)

    def _root_sums(self, residual: np.ndarray) -> np.ndarray:
        histograms = self.root.copy()
        for features, bins, combination_idx in self.combinations:
            residual_sums = np.bincount(combination_idx, residual)
            histograms.imag[0, features] = [
                np.bincount(row, residual_sums, self.n_bins) for row in bins
            ]
        return histograms

    def _sums(self, cells: np.ndarray, place: np.ndarray, n_nodes: int) -> np.ndarray:
        codes = self.codes[cells]
        values = self.amounts[cells]
        node_offsets = place * self.n_bins
        histograms = np.zeros((len(self.shifts), n_nodes * self.n_bins), complex)
        for feature_histogram, shift in zip(histograms, self.shifts):
            flat_idx = ((codes >> shift) & (self.span - 1)).astype(np.intp)
            flat_idx += node_offsets
            np.add.at(feature_histogram, flat_idx, values)
        return histograms.reshape(len(histograms), n_nodes, self.n_bins).swapaxes(0, 1)

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split as a code offset, and whether it is tied within tolerance.

        Adding the offset to a cell's code sets a guard bit if the cell belongs to the lower-weight
        child. The offset is 0 for nodes that cannot be split.
        """
        left = histograms.cumsum(axis=2)
        right = left[..., -1:] - left
        gain = left.imag**2 / np.maximum(left.real, 1) + right.imag**2 / np.maximum(
            right.real, 1
        )
        gain = np.where(histograms.real * right.real > 0, gain, -np.inf).reshape(
            len(histograms), -1
        )
        node_idx = np.arange(len(histograms))
        best_idx = gain.argmax(axis=1)
        (feature, split_bin), best_gain = (
            np.divmod(best_idx, self.n_bins),
            gain[node_idx, best_idx],
        )
        is_left_smaller = (
            left.real[node_idx, feature, split_bin]
            < right.real[node_idx, feature, split_bin]
        )
        offsets = np.where(
            is_left_smaller, -1 - split_bin, self.span - 1 - split_bin
        ) * (best_gain >= 0)
        n_best = np.count_nonzero(gain > (best_gain - self.rounding)[:, None], axis=1)
        return offsets.astype(self.codes.dtype) << self.shifts[feature], n_best > 1
