"""Task-local decision tree operations: histogram building, split selection and traversal.

Node k has the children 2k and 2k + 1. ``bins`` has one row per cell and ``counts`` one column per
cell: its total weight, its positive-class weight and, where cell counts are needed, a 1. Split
selection follows MLlib's rule and arithmetic, so the same bins and features produce the same tree.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import permutations
from typing import NamedTuple

import numpy as np

from siltwind.schemas import MEASURES

LEAF = -1
MIXED = -1

# Cells that have reached a leaf are only dropped once the active fraction falls below this value.
MIN_ACTIVE_CELL_FRACTION = 0.8

SPLIT_FIELDS = [("id", "u4"), ("feature", "i1"), ("cut", "i4")]
COUNT_FIELDS = ("weight", "positive", "cells")
NODE_DTYPE = np.dtype(
    [*SPLIT_FIELDS, ("gain", "f8"), *((name, "f8") for name in COUNT_FIELDS)]
)
STORED_NODE_DTYPE = np.dtype([*SPLIT_FIELDS, ("share", "f8"), ("decrease", "f4")])


class Tree(NamedTuple):
    """Training parameters for one tree. Feature subsets are determined by ``key`` and node id."""

    key: int
    max_depth: int
    max_features: int
    min_samples_leaf: int
    criterion: str
    n_bins: int

    def can_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that contain both labels and have not reached max depth."""
        is_impure = (nodes["positive"] > 0) & (nodes["positive"] < nodes["weight"])
        return is_impure & (nodes["id"] < 2**self.max_depth)

    def features(self, nodes: np.ndarray) -> np.ndarray:
        """Return the candidate split features, with one column per node."""
        hashes = nodes["id"] + np.uint64(self.key)
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ (hashes >> 30)) * np.uint64(multiplier)
        subsets = _feature_permutations(self.max_features)
        return subsets[(hashes >> 32) % len(subsets)].T

    def histograms(
        self,
        nodes: np.ndarray,
        node_idx: np.ndarray,
        bins: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Sum each row of ``counts`` by feature, node and bin. ``node_idx`` maps cells to nodes."""
        slots = self._slots(node_idx, bins.T.copy(), self.features(nodes))
        size = len(nodes) * self.n_bins
        sums = [
            [np.bincount(slot, weights, size) for slot in slots] for weights in counts
        ]
        return np.reshape(sums, (len(counts), -1))

    def split(self, nodes: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Set each node's best split in place; return two children each, empty if gain is zero."""
        slots = np.flatnonzero(histograms[0] > 0)
        return self._split(
            nodes, self.features(nodes), slots, histograms.take(slots, axis=1)
        )

    def branch(self, root: int, bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Grow the subtree at ``root`` from the cells that reach it, and return all its nodes."""
        level, node_idx = leaves([root]), np.zeros(len(bins), np.intp)
        level["weight"], level["positive"] = counts.sum(axis=1)
        # Bit-pack both counts of a cell into one integer so they can be summed in a single pass.
        shift = int(level["weight"][0]).bit_length()
        weight, positive = counts.astype(np.int64).astype(
            np.int64 if shift < 32 else object
        )
        columns, packed, cell_idx = (
            bins.T.copy(),
            weight + (positive << shift),
            np.arange(len(bins)),
        )
        levels = [level]
        splittable = self.can_split(level)
        while len(parents := level.compress(splittable)):
            features = self.features(parents)
            n_parents = len(parents)
            # Counting all features is cheaper than gathering most of them for every cell.
            subset = features if 2 * len(features) < len(columns) else None
            slots = self._slots(node_idx, columns, subset)
            sums = np.zeros((len(slots), n_parents + 1, self.n_bins), packed.dtype)
            for feature_sums, slot in zip(sums, slots):
                np.add.at(feature_sums.ravel(), slot, packed)
            sums = (
                sums[features, np.arange(n_parents)]
                if subset is None
                else sums[:, :n_parents]
            ).ravel()
            sums = sums[nonempty_slots := np.flatnonzero(sums != 0)]
            sums = np.array([sums & (2**shift - 1), sums >> shift], np.int64)
            children = self._split(parents, features, nonempty_slots, sums)
            for name in ("feature", "cut", "gain"):
                level[name][splittable] = parents[name]
            levels.append(level := children.compress(children["weight"] > 0))
            if not (splittable := self.can_split(level)).any():
                break

            split_row = parents["feature"].astype(np.intp)
            split_row = (
                split_row if subset is None else (subset == split_row).argmax(axis=0)
            )
            if len(slots) > 1:
                slots = slots.ravel()[
                    np.append(split_row * len(cell_idx), 0)[node_idx] + cell_idx
                ]
            node_idx = self._onward(parents, children)[slots.ravel()]
            is_active = node_idx < np.count_nonzero(splittable)
            if np.count_nonzero(is_active) < MIN_ACTIVE_CELL_FRACTION * len(cell_idx):
                active_idx = np.flatnonzero(is_active)
                node_idx, columns, packed = (
                    v.take(active_idx, axis=-1) for v in (node_idx, columns, packed)
                )
                cell_idx = cell_idx[: len(active_idx)]
        return np.concatenate(levels)

    def _slots(
        self, node_idx: np.ndarray, columns: np.ndarray, features: np.ndarray | None
    ) -> np.ndarray:
        """Return each cell's (node, bin) histogram slot, one row per feature (all if ``None``)."""
        if features is not None:
            offsets = (features * len(node_idx)).take(node_idx, axis=1, mode="clip")
            offsets += np.arange(len(node_idx))
            columns = columns.take(offsets)
        slots = columns.astype(np.intp)
        slots += node_idx * self.n_bins
        return slots

    def _onward(self, parents: np.ndarray, children: np.ndarray) -> np.ndarray:
        """Map each slot to its child's index among splittable children, or to a sentinel node."""
        splittable = np.append(self.can_split(children), [False, False])
        child_idx = np.where(splittable, splittable.cumsum() - 1, splittable.sum())
        n_left = np.append(parents["cut"] + 1, 0)
        return child_idx.repeat(np.column_stack([n_left, self.n_bins - n_left]).ravel())

    def _split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        slots: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Implement ``split`` on sparse histograms, given the non-empty slots and their counts."""
        hist_idx = slots // self.n_bins
        sizes = np.bincount(hist_idx)
        starts = sizes.cumsum() - sizes
        left = counts.cumsum(axis=1)
        left -= (left.take(starts, axis=1) - counts.take(starts, axis=1)).take(
            hist_idx, axis=1
        )
        left = left.astype(float)
        total = left.take(starts + sizes - 1, axis=1)
        parent = total.take(hist_idx, axis=1)
        gain = self._impurity(total)[hist_idx]
        right = parent - left
        for side in (left, right):
            gain -= side[0] / parent[0] * self._impurity(side)
        gain *= np.minimum(left[0], right[0]) >= self.min_samples_leaf
        np.maximum.at(max_gain := np.zeros(len(sizes)), hist_idx, gain)
        best_hist = max_gain.reshape(features.shape).argmax(axis=0) * len(
            nodes
        ) + np.arange(len(nodes))
        to_split = np.flatnonzero(max_gain[best_hist] > 0)
        best_hist = best_hist[to_split]
        tied = np.flatnonzero(gain == max_gain[hist_idx])
        best = tied[tied.searchsorted(starts[best_hist])]
        nodes["feature"][to_split], nodes["gain"][to_split] = (
            features.take(best_hist),
            max_gain[best_hist],
        )
        nodes["cut"][to_split] = slots[best] % self.n_bins
        children = leaves(
            np.column_stack([2 * nodes["id"], 2 * nodes["id"] + 1]).ravel()
        )
        for name, node_sum, left_sum, right_sum in zip(
            COUNT_FIELDS, total, left, right
        ):
            nodes[name] = node_sum[: len(nodes)]
            children[name][2 * to_split], children[name][2 * to_split + 1] = (
                left_sum[best],
                right_sum[best],
            )
        return children

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        weight = np.maximum(counts[0], 1)
        p_neg = (counts[0] - counts[1]) / weight
        p_pos = counts[1] / weight
        if self.criterion == "gini":
            return 1 - p_neg * p_neg - p_pos * p_pos
        return -sum(p * (np.log(p + (p == 0)) / np.log(2)) for p in (p_neg, p_pos))


def leaves(ids: Iterable[int]) -> np.ndarray:
    """Create empty leaf nodes with the given ids."""
    nodes = np.zeros(len(ids := np.asarray(ids)), NODE_DTYPE)
    nodes["id"], nodes["feature"] = ids, LEAF
    return nodes


def left_child_indices(nodes: np.ndarray) -> np.ndarray:
    """Return the index of each node's left child, given one tree's nodes sorted by id."""
    is_internal = nodes["feature"] != LEAF
    return np.where(is_internal, 2 * is_internal.cumsum() - 1, LEAF)


def find_leaf_indices(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of each cell's leaf in one tree's nodes."""
    is_internal = nodes["feature"] != LEAF
    next_idx = np.where(is_internal, left_child_indices(nodes), np.arange(len(nodes)))
    threshold = np.where(is_internal, nodes["cut"], np.iinfo(np.int32).max)
    feature = nodes["feature"].astype(np.intp)
    offsets = np.arange(0, bins.size, len(MEASURES))
    node_idx = np.zeros(len(bins), np.intp)
    for _ in range(int(nodes["id"][-1]).bit_length() - 1):
        node_idx = next_idx.take(node_idx) + (
            bins.take(offsets + feature.take(node_idx)) > threshold.take(node_idx)
        )
    return node_idx


def probabilities_by_max_depth(
    left: np.ndarray,
    right: np.ndarray,
    prediction: np.ndarray,
    probability: np.ndarray,
    depths: Iterable[int],
) -> Iterator[np.ndarray]:
    """For each depth limit, yield the probability of every node's leaf in the pruned tree.

    That leaf is the node's ancestor at the limit, or a higher one: MLlib collapses any subtree
    whose leaves all predict the same class.
    """
    levels, level = [], np.array([0])
    while len(parents := level[left[level] >= 0]):
        levels.append((parents, left[parents], right[parents]))
        level = np.column_stack(levels[-1][1:]).ravel()
    for max_depth in depths:
        subtree_class = prediction.astype(np.int8)
        pruned_probs = probability.copy()
        for parents, left_idx, right_idx in reversed(levels[:max_depth]):
            subtree_class[parents] = np.where(
                subtree_class[left_idx] == subtree_class[right_idx],
                subtree_class[left_idx],
                MIXED,
            )
        for parents, left_idx, right_idx in levels:
            prune = subtree_class[parents] != MIXED
            pruned_probs[left_idx[prune]] = pruned_probs[right_idx[prune]] = (
                pruned_probs[parents[prune]]
            )
        yield pruned_probs


@cache
def _feature_permutations(size: int) -> np.ndarray:
    features = range(len(MEASURES))
    return np.array(
        list(permutations(features, size)) if size < len(features) else [features]
    )
