"""Random forests stored in a scratch table, for models too large to collect to the driver."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby, product
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.functions.labels import has_all_measures, predicted_label
from siltwind.ml.bins import BIN_COLUMNS, fit_quantile_bins
from siltwind.ml.growth import TreeSpec, bin_matrix, grow_trees
from siltwind.ml.nodes import (
    STORED_NODE_DTYPE,
    Tree,
    find_leaf_indices,
    left_child_indices,
    probabilities_by_max_depth,
)
from siltwind.operators.partitioning import join_lookup
from siltwind.schemas import BIGINT, INT, MEASURES, record
from siltwind.storage.scratch import materialize
from siltwind.storage.tables import create_small_dataframe

if TYPE_CHECKING:
    from siltwind.ml.models import Forest

# Maximum depth that MLlib supports and at which node ids still fit their data type.
MAX_TREE_DEPTH = 30

# Fixed-point scale for probabilities. Integer sums are order-independent, so ties stay exact.
VOTE_SCALE = 10**13

# Approximate maximum number of nodes and of cells per tile (one cogroup).
TILE_NODES = 3_000_000
TILE_CELLS = 250_000


@dataclass(frozen=True)
class StoredForests:
    """Each configuration in ``forests``, fitted on each training set (``part``)."""

    forests: Sequence["Forest"]
    bins: Sequence[Bucketizer]
    nodes: DataFrame

    @classmethod
    def fit(
        cls, parts: Sequence[DataFrame], forests: Sequence["Forest"]
    ) -> "StoredForests":
        """Fit bins and forests independently for each part, using all of its rows."""
        if not parts:
            raise ValueError(
                "there are no rows with all five features to fit a model on"
            )
        if len({forest.n_bins for forest in forests}) != 1:
            raise ValueError(
                "forests that are fitted together must have the same number of bins"
            )
        parts = [df.select(*MEASURES, "label") for df in parts]
        bins = fit_quantile_bins(_union_parts(parts), len(parts), forests[0].n_bins)
        return cls.fit_binned(
            _bin_features(parts, bins).withColumn("weight", F.lit(1)), bins, forests
        )

    @classmethod
    def fit_binned(
        cls,
        binned_df: DataFrame,
        bins: Sequence[Bucketizer],
        forests: Sequence["Forest"],
    ) -> "StoredForests":
        """Fit on rows with ``part``, that part's bin indices, ``label`` and integer ``weight``."""
        cells = binned_df.groupBy("part", *BIN_COLUMNS).agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col("label")).alias("positive"),
        )
        tree_specs = [
            _build_tree_spec(forest, part, tree_index)
            for part, forest in product(range(len(bins)), forests)
            for tree_index in range(forest.n_trees)
        ]
        return cls(forests, bins, grow_trees(cells, tree_specs))

    def predict(
        self, parts: Sequence[DataFrame], depths: Sequence[int] = (MAX_TREE_DEPTH,)
    ) -> DataFrame:
        """Score each row once per ``forest`` of its ``part`` and per ``max_depth``.

        ``probability`` and ``prediction`` come from the forest truncated to that depth.
        """
        df, depths = _bin_features(parts, self.bins), sorted(set(depths))
        cells = df.filter(has_all_measures()).select("part", *BIN_COLUMNS).distinct()
        votes = self.votes(materialize(cells, "scored-cells"), depths)
        df = df.withColumn("forest", F.explode(F.lit(list(range(len(self.forests))))))
        share_cols = [f"share_{depth}" for depth in depths]
        by_depth = F.stack(
            F.lit(len(depths)), *sum(zip(map(F.lit, depths), share_cols), ())
        )
        return (
            join_lookup(df, votes, ["part", "forest", *BIN_COLUMNS], "left")
            .select("*", by_depth.alias("max_depth", "probability"))
            .withColumn("prediction", predicted_label(F.col("probability")))
            .drop(*share_cols, *BIN_COLUMNS)
        )

    def votes(
        self, cells: DataFrame, depths: Sequence[int] = (MAX_TREE_DEPTH,)
    ) -> DataFrame:
        """Return the mean probability, ``share_<depth>``, per ``part``, ``forest`` and cell.

        ``cells`` holds each part's distinct bin combinations. Cells are hashed into buckets
        (``lane``) and trees are batched (``pack``). Each bucket-batch pair is scored as one tile.
        """
        spark = cells.sparkSession
        share_cols = [f"share_{depth}" for depth in depths]
        tile_plan = self._tiles(dict(cells.groupBy("part").count().collect()))
        fields = ("tile", "part", "forest", "lane", "n_lanes", "tree")
        tiles = create_small_dataframe(
            spark, tile_plan, record(**dict.fromkeys(fields, INT))
        )
        n_tiles = tile_plan[-1]["tile"] + 1 if tile_plan else 1

        def score_tile(tile_cells: pa.Table, node_runs: pa.Table) -> pa.Table:
            bins = bin_matrix(tile_cells)
            sums = np.zeros((len(depths), len(tile_cells)), np.int64)
            tree_ids = node_runs["tree"].to_numpy()
            for tree_id in np.unique(tree_ids):
                nodes = _merge_node_runs(
                    node_runs["nodes"][i] for i in np.flatnonzero(tree_ids == tree_id)
                )
                left = left_child_indices(nodes)
                leaf = find_leaf_indices(nodes, bins)
                scaled_probs = np.rint(nodes["share"] * VOTE_SCALE).astype(np.int64)
                probs_by_depth = probabilities_by_max_depth(
                    left, left + 1, nodes["share"] > 0.5, scaled_probs, depths
                )
                for total, probs in zip(sums, probs_by_depth):
                    total += probs.take(leaf)
            return pa.table(
                {name: tile_cells[name] for name in keys} | dict(zip(share_cols, sums))
            )

        keys = ("part", "forest", *BIN_COLUMNS)
        in_bucket = F.pmod(F.hash(*BIN_COLUMNS), F.col("n_lanes")) == F.col("lane")
        bucketed_cells = cells.join(
            F.broadcast(tiles.drop("tree").distinct()), "part"
        ).filter(in_bucket)
        tree_batches = self.nodes.join(
            F.broadcast(tiles.selectExpr("tile AS pack", "tree")), "tree"
        )
        tree_batches = tree_batches.repartitionById(n_tiles, "pack").groupBy("pack")
        schema = record(**dict.fromkeys(keys, INT), **dict.fromkeys(share_cols, BIGINT))
        cogrouped = (
            bucketed_cells.repartitionById(n_tiles, "tile")
            .groupBy("tile")
            .cogroup(tree_batches)
        )
        denominator = F.get(
            F.lit([forest.n_trees * VOTE_SCALE for forest in self.forests]), "forest"
        )
        means = ((F.sum(name) / denominator).alias(name) for name in share_cols)
        return cogrouped.applyInArrow(score_tile, schema).groupBy(*keys).agg(*means)

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances, weighting all trees equally."""

        def compute_tree_importances(node_runs: pa.Table) -> pa.Table:
            nodes = _merge_node_runs(node_runs["nodes"])
            left = left_child_indices(nodes)
            node_indices = np.arange(len(nodes))
            (leaf,) = probabilities_by_max_depth(
                left, left + 1, nodes["share"] > 0.5, node_indices, [MAX_TREE_DEPTH]
            )
            # As in MLlib, exclude splits whose children are pruned into a single leaf.
            splits = nodes[(left >= 0) & (leaf[left] != leaf)]
            sums = np.bincount(splits["feature"], splits["decrease"], len(MEASURES))
            return pa.table({"shares": [sums / (sums.sum() or 1)]})

        by_tree = self.nodes.groupBy("tree").applyInArrow(
            compute_tree_importances, "shares array<double>"
        )
        totals = np.sum(sorted(scores for (scores,) in by_tree.collect()), axis=0)
        return (totals / (totals.sum() or 1)).tolist()

    def _tiles(self, n_cells: dict[int, int]) -> list[dict]:
        """Plan the scoring tiles, returning one record per tile and tree."""
        n_nodes = dict(self.nodes.groupBy("tree").sum("n_nodes").collect())
        forest_keys = [
            (part, forest_index)
            for part, (forest_index, forest) in product(
                range(len(self.bins)), enumerate(self.forests)
            )
            for _ in range(forest.n_trees)
        ]
        tiles = []
        for (part, forest), trees in groupby(
            range(len(forest_keys)), forest_keys.__getitem__
        ):
            trees, n_buckets = list(trees), math.ceil(n_cells.get(part, 0) / TILE_CELLS)
            tree_batches = batched(
                trees, math.ceil(TILE_NODES / max(n_nodes[tree] for tree in trees))
            )
            fields = {"part": part, "forest": forest, "n_lanes": n_buckets}
            tiles += [
                (fields | {"lane": bucket}, batch)
                for bucket, batch in product(range(n_buckets), tree_batches)
            ]
        return [
            fields | {"tile": tile_id, "tree": tree}
            for tile_id, (fields, batch) in enumerate(tiles)
            for tree in batch
        ]


def _merge_node_runs(node_runs: Iterable[pa.BinaryScalar]) -> np.ndarray:
    nodes = np.frombuffer(b"".join(run.as_py() for run in node_runs), STORED_NODE_DTYPE)
    return nodes.take(nodes["id"].argsort(kind="stable"))


def _bin_features(parts: Sequence[DataFrame], bins: Sequence[Bucketizer]) -> DataFrame:
    """Add ``part`` and integer bin indices, which are null unless a row has all five features."""
    df = _union_parts(
        [
            bucketizer.transform(part)
            for part, bucketizer in zip(parts, bins, strict=True)
        ]
    )
    is_complete = has_all_measures()
    return df.withColumns(
        {c: F.when(is_complete, F.col(c).cast("int")) for c in BIN_COLUMNS}
    )


def _union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Union the parts with a ``part`` index column, coalescing to avoid many small tasks."""
    indexed_dfs = (df.withColumn("part", F.lit(part)) for part, df in enumerate(parts))
    combined_df = reduce(DataFrame.union, indexed_dfs)
    if len(parts) == 1:
        return combined_df
    parallelism = combined_df.sparkSession.sparkContext.defaultParallelism
    return combined_df.coalesce(max(parallelism, len(parts[0].inputFiles())))


def _build_tree_spec(forest: "Forest", part: int, tree_index: int) -> TreeSpec:
    sizes = (forest.max_features, forest.min_samples_leaf, forest.max_depth + 1)
    if (
        min(sizes) < 1
        or forest.max_depth > MAX_TREE_DEPTH
        or forest.criterion not in ("gini", "entropy")
    ):
        raise ValueError(f"{forest} cannot be grown")
    seeds = np.random.SeedSequence([forest.seed % 2**64, part, tree_index])
    tree_seed, bagging_seed = seeds.generate_state(2, np.uint64).tolist()
    tree = Tree(tree_seed, *(getattr(forest, name) for name in Tree._fields[1:]))
    return TreeSpec(tree, part, bagging_seed if forest.n_trees > 1 else None)
