"""Distributed training of many decision trees at once, with their nodes stored in a table.

Training rows are pre-aggregated into cells (distinct bin combinations). For nodes with many cells,
tasks compute partial histograms over blocks of cells, and Spark merges them to choose the split.
This takes one pass per level for all trees. Cells are then shuffled by the node they reach, and
each subtree is built in a group of bounded size. Only the top levels are collected to the driver.

This shuffles the cells once per tree. When there are many trees and the cells take only a few
megabytes, they are instead shuffled once per group of trees, and each tree is built in one task.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.functions.json_text import array_literal
from siltwind.ml.bins import BIN_COLUMNS
from siltwind.ml.nodes import (
    COUNT_FIELDS,
    LEAF,
    NODE_DTYPE,
    STORED_NODE_DTYPE,
    Tree,
    find_leaf_indices,
    leaves,
)
from siltwind.operators.partitioning import task_count
from siltwind.schemas import INT, record
from siltwind.storage.scratch import materialize
from siltwind.storage.tables import create_small_dataframe

BLOCK_CELLS = 16_000
BRANCH_CELLS = 150_000
NODES_PER_ROW = 1_000

# Minimum and maximum number of (tree, cell) pairs per task.
TASK_VISITS = (20_000, 4_000_000)

# With at least this many trees and at most this many cells per part, build full trees in groups.
MANY_TREES_THRESHOLD = 64
WHOLE_TREE_CELLS = 1_000_000
TREES_PER_GROUP = 40

NODE_CHUNK_SCHEMA = "tree long, n_nodes long, nodes binary"

Batches = Iterator[pa.RecordBatch]


class TreeSpec(NamedTuple):
    """A tree to train on one ``part``. ``bag`` is the bootstrap seed, or None to use all rows."""

    tree: Tree
    part: int
    bag: int | None


def grow_trees(cells: DataFrame, specs: Sequence[TreeSpec]) -> DataFrame:
    """Train the trees and return each ``tree``'s serialized ``nodes`` in chunks of ``n_nodes``.

    Args:
        cells: total ``weight`` and ``positive`` weight per ``part`` and bin combination.
        specs: the trees to train. Tree IDs are assigned from 0 in this order.
    """
    cells = materialize(cells, "cells")
    part_sizes = dict(cells.groupBy("part").count().collect())
    if any(spec.part not in part_sizes for spec in specs):
        raise ValueError("there are no rows with all five features to fit a model on")
    n_visits = sum(part_sizes[spec.part] for spec in specs)
    n_tasks = task_count(cells.sparkSession, n_visits, *TASK_VISITS)
    blocks_df = _build_blocks(
        cells, [part_sizes[part] for part in range(len(part_sizes))], n_tasks
    )
    if (
        len(specs) >= MANY_TREES_THRESHOLD
        and max(part_sizes.values()) <= WHOLE_TREE_CELLS
    ):
        return materialize(_grow_full_trees(blocks_df, specs), "nodes")
    blocks_df.persist()
    try:
        finalized_nodes, subtree_roots = _grow_top_levels(blocks_df, specs)
        top_chunks = pa.concat_tables(
            _serialize_nodes(tree_id, nodes)
            for tree_id, nodes in finalized_nodes.items()
        )
        subtrees_df = _grow_subtrees(blocks_df, specs, subtree_roots, n_tasks)
        top_chunks = cells.sparkSession.createDataFrame(
            top_chunks.combine_chunks(), subtrees_df.schema
        )
        return materialize(subtrees_df.union(top_chunks), "nodes")
    finally:
        blocks_df.unpersist()


def bin_matrix(cells: pa.Table) -> np.ndarray:
    """Return a matrix of bin indices, one row per cell, in the smallest dtype that fits."""
    return downcast_unsigned(
        np.column_stack([cells[name].to_numpy() for name in BIN_COLUMNS])
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _build_blocks(
    cells: DataFrame, part_sizes: Sequence[int], n_tasks: int
) -> DataFrame:
    """Hash-partition the cells into blocks and serialize each block as one row.

    Sampling is seeded per block, so block assignment must depend only on the cells.
    """
    block_counts = [math.ceil(size / BLOCK_CELLS) for size in part_sizes]
    block_offsets = [0, *accumulate(block_counts)]
    offset, n_blocks = (
        F.get(array_literal(values, INT), "part")
        for values in (block_offsets, block_counts)
    )

    def serialize_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in BIN_COLUMNS])
        part = block["part"][0].as_py()
        positive = block["positive"].to_numpy()
        class_counts = downcast_unsigned(
            np.array([block["weight"].to_numpy() - positive, positive])
        )
        block_data = (
            key[0].as_py() - block_offsets[part],
            bin_matrix(block),
            class_counts,
        )
        return pa.table(
            {"part": block["part"][:1], "cells": [pickle.dumps(block_data)]}
        )

    return (
        cells.withColumn("block", offset + F.pmod(F.hash(*BIN_COLUMNS), n_blocks))
        .repartitionById(min(n_tasks, block_offsets[-1]), "block")
        .groupBy("block")
        .applyInArrow(serialize_block, "part int, cells binary")
    )


def _grow_top_levels(
    blocks_df: DataFrame, specs: Sequence[TreeSpec]
) -> tuple[dict, dict]:
    """Split every root and every node with more than ``BRANCH_CELLS`` cells.

    Returns two dicts keyed by tree ID: the finalized nodes, and all nodes built so far paired with
    the indices of the subtree roots that remain to be split.
    """
    nodes_by_tree = {tree_id: leaves([1]) for tree_id in range(len(specs))}
    frontier = dict.fromkeys(nodes_by_tree, np.array([0]))
    while frontier:
        targets = {
            tree_id: (nodes_by_tree[tree_id], node_idx)
            for tree_id, node_idx in frontier.items()
        }
        frontier = {}
        for tree_id, payload in _split_level(blocks_df, specs, targets).collect():
            n_existing = len(nodes_by_tree[tree_id])
            nodes = np.frombuffer(payload, NODE_DTYPE)
            is_large = specs[tree_id].tree.can_split(nodes) & (
                nodes["cells"] > BRANCH_CELLS
            )
            nodes_by_tree[tree_id], frontier[tree_id] = (
                nodes,
                n_existing + np.flatnonzero(is_large[n_existing:]),
            )
        frontier = {
            tree_id: node_idx for tree_id, node_idx in frontier.items() if len(node_idx)
        }
    finalized_nodes, subtree_roots = {}, {}
    for tree_id, nodes in nodes_by_tree.items():
        is_splittable_leaf = specs[tree_id].tree.can_split(nodes) & (
            nodes["feature"] == LEAF
        )
        is_pending = is_splittable_leaf & (nodes["cells"] <= BRANCH_CELLS)
        finalized_nodes[tree_id], subtree_roots[tree_id] = nodes[~is_pending], (
            nodes,
            np.flatnonzero(is_pending),
        )
    return finalized_nodes, subtree_roots


def _split_level(
    blocks_df: DataFrame, specs: Sequence[TreeSpec], targets: dict
) -> DataFrame:
    """Split the target nodes and return each ``tree``'s updated nodes, serialized in ``top``."""
    sc = blocks_df.sparkSession.sparkContext
    broadcast_targets = sc.broadcast(targets)

    def compute_histograms(batches: Batches) -> Batches:
        totals = {}
        for tree_id, target_idx, bins, counts in _route_to_nodes(
            batches, specs, broadcast_targets.value
        ):
            nodes, node_idx = broadcast_targets.value[tree_id]
            counts = np.vstack([counts, np.ones(len(bins))])
            block_histograms = specs[tree_id].tree.histograms(
                nodes[node_idx], target_idx, bins, counts
            )
            totals[tree_id] = totals.get(tree_id, 0) + block_histograms
        if totals:
            payloads = [histograms.tobytes() for histograms in totals.values()]
            yield pa.record_batch({"tree": list(totals), "histograms": payloads})

    def split_nodes(partial_histograms: pa.Table) -> pa.Table:
        totals, serialized_trees = {}, []
        for tree_id, payload in zip(
            partial_histograms["tree"].to_pylist(), partial_histograms["histograms"]
        ):
            totals[tree_id] = totals.get(tree_id, 0) + np.frombuffer(
                payload.as_buffer()
            )
        for tree_id, histograms in totals.items():
            tree, (nodes, node_idx) = (
                specs[tree_id].tree,
                broadcast_targets.value[tree_id],
            )
            parents = nodes[node_idx]
            children = tree.split(parents, histograms.reshape(len(COUNT_FIELDS), -1))
            nodes = np.concatenate([nodes, children[children["weight"] > 0]])
            nodes[node_idx] = parents
            serialized_trees.append(nodes.tobytes())
        return pa.table({"tree": list(totals), "top": serialized_trees})

    n_groups = min(len(targets), max(sc.defaultParallelism, math.isqrt(len(targets))))
    return (
        blocks_df.mapInArrow(compute_histograms, "tree long, histograms binary")
        .withColumn("lot", F.pmod(F.hash("tree"), F.lit(n_groups)))
        .repartitionById(min(n_groups, sc.defaultParallelism), "lot")
        .groupBy("lot")
        .applyInArrow(split_nodes, "tree long, top binary")
    )


def _grow_subtrees(
    blocks_df: DataFrame, specs: Sequence[TreeSpec], subtree_roots: dict, n_tasks: int
) -> DataFrame:
    broadcast_roots = blocks_df.sparkSession.sparkContext.broadcast(subtree_roots)

    def partition_by_subtree(batches: Batches) -> Batches:
        for tree_id, target_idx, bins, counts in _route_to_nodes(
            batches, specs, broadcast_roots.value
        ):
            nodes, node_idx = broadcast_roots.value[tree_id]
            sizes, order = np.bincount(target_idx), downcast_unsigned(
                target_idx
            ).argsort(kind="stable")
            nonempty_idx = np.flatnonzero(sizes)
            chunks = [
                pickle.dumps(
                    (
                        bins.take(cell_idx, axis=0).T.copy(),
                        downcast_unsigned(counts.take(cell_idx, axis=1)),
                    )
                )
                for cell_idx in np.split(order, sizes[nonempty_idx].cumsum()[:-1])
            ]
            root_ids = nodes["id"][node_idx[nonempty_idx]].astype(np.int64)
            yield pa.record_batch(
                {
                    "tree": np.full(len(root_ids), tree_id),
                    "root": root_ids,
                    "cells": chunks,
                }
            )

    def build_subtree(key: tuple, chunks: pa.Table) -> pa.Table:
        tree_id, root_id = (value.as_py() for value in key)
        bins, counts = map(
            np.hstack, zip(*map(pickle.loads, chunks["cells"].to_pylist()))
        )
        nodes = specs[tree_id].tree.branch(root_id, bins.T, counts.astype(float))
        return _serialize_nodes(tree_id, nodes)

    return (
        blocks_df.mapInArrow(partition_by_subtree, "tree long, root long, cells binary")
        .repartition(n_tasks, "tree", "root")
        .groupBy("tree", "root")
        .applyInArrow(build_subtree, NODE_CHUNK_SCHEMA)
    )


def _grow_full_trees(blocks_df: DataFrame, specs: Sequence[TreeSpec]) -> DataFrame:
    """Build full trees by replicating each part's blocks to every group of its trees.

    Trees with the same ``bag`` share a bootstrap sample.
    """
    spark = blocks_df.sparkSession
    group_size = math.ceil(
        len(specs) / task_count(spark, len(specs), 1, TREES_PER_GROUP)
    )
    sample_keys = [(spec.part, spec.bag or 0) for spec in specs]
    tree_ids = sorted(range(len(specs)), key=sample_keys.__getitem__)
    trees_by_part = groupby(tree_ids, lambda tree_id: specs[tree_id].part)
    tree_groups = [
        group
        for _, part_tree_ids in trees_by_part
        for group in batched(part_tree_ids, group_size)
    ]

    def build_trees(batches: Batches) -> Batches:
        blocks_by_group = defaultdict(list)
        for block in (block for batch in batches for block in batch.to_pylist()):
            blocks_by_group[block["lot"]].append(pickle.loads(block["cells"]))
        for group_id, group_blocks in blocks_by_group.items():
            for seed, bag_tree_ids in groupby(
                tree_groups[group_id], lambda tree_id: specs[tree_id].bag
            ):
                bins, counts = zip(
                    *(_bootstrap_sample(seed, *block) for block in group_blocks)
                )
                bins = np.asfortranarray(np.vstack(bins))
                counts = np.hstack(counts).astype(float)
                for tree_id in bag_tree_ids:
                    nodes = specs[tree_id].tree.branch(1, bins, counts)
                    yield from _serialize_nodes(tree_id, nodes).to_batches()

    group_parts = [
        {"lot": group_id, "part": specs[group[0]].part}
        for group_id, group in enumerate(tree_groups)
    ]
    return (
        blocks_df.join(
            F.broadcast(
                create_small_dataframe(spark, group_parts, record(lot=INT, part=INT))
            ),
            "part",
        )
        .repartitionById(len(tree_groups), "lot")
        .mapInArrow(build_trees, NODE_CHUNK_SCHEMA)
    )


def _route_to_nodes(
    batches: Batches, specs: Sequence[TreeSpec], targets: dict
) -> Iterator[tuple]:
    """For each block and tree, yield the sampled cells that reach a target node, with its index."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        block_data = pickle.loads(block["cells"])
        tree_ids = [
            tree_id for tree_id in targets if specs[tree_id].part == block["part"]
        ]
        tree_ids.sort(key=lambda tree_id: specs[tree_id].bag or 0)
        for seed, bag_tree_ids in groupby(tree_ids, lambda tree_id: specs[tree_id].bag):
            bins, counts = _bootstrap_sample(seed, *block_data)
            for tree_id in bag_tree_ids:
                nodes, node_idx = targets[tree_id]
                node_to_target = np.full(len(nodes), -1)
                node_to_target[node_idx] = np.arange(len(node_idx))
                target_idx = node_to_target.take(find_leaf_indices(nodes, bins))
                if len(cell_idx := np.flatnonzero(target_idx >= 0)):
                    yield tree_id, target_idx[cell_idx], bins.take(
                        cell_idx, axis=0
                    ), counts.take(cell_idx, axis=1)


def _bootstrap_sample(
    seed: int | None, block_idx: int, bins: np.ndarray, class_counts: np.ndarray
) -> tuple:
    """Return the bins and counts of a block's in-bag cells. A ``seed`` of None disables sampling."""
    # The sum of n per-row Poisson(1) samples is equivalent to a single Poisson(n) sample.
    sampled_counts = (
        class_counts
        if seed is None
        else _make_rng(seed, block_idx).poisson(class_counts)
    )
    weight = sampled_counts.sum(axis=0, dtype=np.int64)
    in_bag_idx = np.flatnonzero(weight > 0)
    return bins.take(in_bag_idx, axis=0), np.array(
        [weight[in_bag_idx], sampled_counts[1][in_bag_idx]]
    )


def _make_rng(*seeds: int) -> np.random.Generator:
    return np.random.default_rng(seeds)


def _serialize_nodes(tree_id: int, nodes: np.ndarray) -> pa.Table:
    stored_nodes = np.empty(len(nodes), STORED_NODE_DTYPE)
    for name in ("id", "feature", "cut"):
        stored_nodes[name] = nodes[name]
    stored_nodes["share"] = nodes["positive"] / np.maximum(nodes["weight"], 1)
    stored_nodes["decrease"] = nodes["gain"] * nodes["weight"]
    chunks = np.split(
        stored_nodes, range(NODES_PER_ROW, len(stored_nodes), NODES_PER_ROW)
    )
    return pa.Table.from_pylist(
        [
            {"tree": tree_id, "n_nodes": len(chunk), "nodes": chunk.tobytes()}
            for chunk in chunks
        ]
    )
