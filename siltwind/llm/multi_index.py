"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Based on Babenko and Lempitsky, "The inverted multi-index" (2012). The two halves of each unit
vector are quantized separately, and each pair of centroids defines a cell. A query probes cells in
order of summed centroid distance until it has enough candidates, which are then reranked exactly.
The number of candidates needed depends on the data, so it is calibrated against brute force.

Cells are concatenated and split into shards of bounded size, so a large cell spans several shards.
Queries are routed to the shards that hold their cells, and each shard returns only its top k.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltwind.llm.batches import sizes_to_offsets, offsets_to_segment_ids, places
from siltwind.llm.groups import bounded_sample
from siltwind.llm.scratch import settle
from siltwind.operators.partitioning import repartition_and_group, spread, task_count

Codebooks = tuple[np.ndarray, np.ndarray]

ENTRIES_PER_CELL = 8
MAX_CENTROIDS = 512
KMEANS_ITERATIONS = 12
FEWEST_SHARD_ENTRIES = 1 << 10
MOST_SHARD_ENTRIES = 1 << 15
QUERIES_PER_BLOCK = 256
ROUNDING_TOLERANCE = 1e-12
MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, cell sizes, and ``entries`` with ``vec_id``, ``embedding`` and ``cell``."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)


def build_index(
    vectors: DataFrame, fit_rows: int = 20_000, seed: int = 0
) -> MultiIndex:
    """Build an index over all valid ``vec_id`` and ``embedding`` rows.

    Vectors that are null, all zero or contain a null or non-finite component are dropped, as are
    those whose dimension is not the most common one. The codebooks are fitted by k-means on a
    sample of at most ``fit_rows`` vectors. Duplicate rows count once, both here and as queries.
    An empty input produces an index that returns no matches.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors).groupBy(F.size("embedding").alias("n")).count()
    )
    most_common = dimension_counts.orderBy(F.desc("count"), "n").first()
    dimension, n_rows = most_common or (2, 0)
    valid_vectors = _filter_valid_vectors(vectors, dimension)

    sampled_embeddings = bounded_sample(
        valid_vectors, "vec_id", fit_rows, seed
    ).toArrow()["embedding"]
    sample = (
        _l2_normalize(_to_scaled_matrix(sampled_embeddings, dimension))
        if n_rows
        else np.zeros((1, dimension))
    )
    n_centroids = min(
        math.isqrt(n_rows // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS, len(sample)
    )
    codebooks = tuple(
        _kmeans(subvectors, n_centroids) for subvectors in _split_subvectors(sample)
    )

    @F.arrow_udf("int")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        row_dists, column_dists = _centroid_distances(
            _to_scaled_matrix(embeddings, dimension), codebooks
        )
        return pa.array(
            row_dists.argmin(axis=1) * n_centroids + column_dists.argmin(axis=1),
            pa.int32(),
        )

    entries = settle(
        valid_vectors.distinct().withColumn("cell", assign_cells("embedding")),
        "multi-index",
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.bincount(
        cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy(), n_centroids**2
    )
    return MultiIndex(codebooks, cell_sizes.astype(np.int64), entries)


def search(index: MultiIndex, queries: DataFrame, k: int, n_entries: int) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, probing cells until they cover ``n_entries``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine ``score``. Ties are
    broken by the smaller id. The entry with the query's own id is excluded. Invalid queries return
    no rows, and all others return ``k`` neighbours if the index has that many.
    """
    spark = queries.sparkSession
    dimension = index.dimension
    offsets = sizes_to_offsets(index.cell_sizes)
    n_shards = task_count(
        spark, int(offsets[-1]), FEWEST_SHARD_ENTRIES, MOST_SHARD_ENTRIES
    )
    shard_size = int(offsets[-1]) // n_shards + 1
    broadcast_layout = spark.sparkContext.broadcast((index.codebooks, offsets))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _plan_probes(
                batch, *broadcast_layout.value, shard_size, max(n_entries, k + 1)
            )

    valid_queries = spread(_filter_valid_vectors(queries, dimension).distinct())
    probes = valid_queries.mapInArrow(
        route_queries, f"{valid_queries.schema.toDDL()}, shard long, cells array<int>"
    )
    probes = settle(probes, "visits")

    # Small enough to broadcast: at most MAX_CENTROIDS ** 2 rows.
    cells = pa.table(
        {"cell": range(len(offsets) - 1), "start": offsets[:-1], "n": index.cell_sizes}
    )
    position = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("n"))
    entries = index.entries.join(
        F.broadcast(spark.createDataFrame(cells)), "cell"
    ).select(
        "vec_id", "embedding", "cell", F.floor(position / shard_size).alias("shard")
    )

    # Replicate hot shards once per block of queries to limit skew.
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("n_blocks")
    )
    n_blocks = F.col("n_blocks")
    salted_probes = probes.join(block_counts, "shard").withColumn(
        "block", F.pmod(F.hash("vec_id"), n_blocks)
    )
    replicas = entries.join(block_counts, "shard")
    replicas = replicas.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    combined = replicas.unionByName(salted_probes, allowMissingColumns=True)

    def rerank(group: pa.Table) -> pa.Table:
        shard_entries, shard_queries = (
            group.filter(pc.is_valid(group[name])) for name in ("cell", "cells")
        )
        entry_cells = shard_entries["cell"].to_numpy()
        masks = (
            np.isin(entry_cells, probed_cells.values.to_numpy())
            for probed_cells in shard_queries["cells"]
        )
        return _find_nearest(shard_queries, shard_entries, masks, dimension, k)

    return _select_top_k(
        repartition_and_group(combined, ["shard", "block"]).applyInArrow(
            rerank, MATCH_SCHEMA
        ),
        k,
    )


def entries_for_recall(
    index: MultiIndex, k: int, recall: float = 0.97, n_queries: int = 200, seed: int = 1
) -> int:
    """Estimate how many entries a search must scan to reach the target recall at ``k``.

    A sample of ``n_queries`` entries is searched by brute force in one pass over the index. Each
    true neighbour's depth is then measured in the order in which its query probes the cells.
    """
    queries = bounded_sample(index.entries, "vec_id", n_queries, seed).toArrow()
    ground_truth = exact_neighbors(index, queries, k)
    ground_truth = (
        index.entries.select("vec_id", "cell")
        .join(F.broadcast(ground_truth), "vec_id")
        .toPandas()
    )
    vectors = _to_scaled_matrix(queries["embedding"], index.dimension)
    depths = [0]
    for query_id, *subvector_dists in zip(
        queries["vec_id"], *_centroid_distances(vectors, index.codebooks)
    ):
        cell_dists = np.add.outer(*subvector_dists).ravel()
        for cell in ground_truth["cell"][ground_truth["query_id"] == query_id.as_py()]:
            depths.append(index.cell_sizes[cell_dists < cell_dists[cell]].sum() + 1)
    return int(np.quantile(depths, recall, method="higher"))


def exact_neighbors(index: MultiIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of an in-memory block of queries by brute force."""
    dimension = index.dimension

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(
                queries, batch, [True] * len(queries), dimension, k
            ).to_batches()

    return _select_top_k(index.entries.mapInArrow(search_batches, MATCH_SCHEMA), k)


def cells_by_distance(row_dists: np.ndarray, column_dists: np.ndarray) -> Iterator[int]:
    """Yield cells by ascending summed centroid distance, using the multi-sequence algorithm."""
    rows = np.argsort(row_dists).tolist()
    columns = np.argsort(column_dists).tolist()
    sorted_row_dists = row_dists[rows].tolist()
    sorted_column_dists = column_dists[columns].tolist()
    frontier = [(sorted_row_dists[0] + sorted_column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (
                    sorted_row_dists[row] + sorted_column_dists[column + 1],
                    row,
                    column + 1,
                ),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier,
                (sorted_row_dists[row + 1] + sorted_column_dists[0], row + 1, 0),
            )


def _plan_probes(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    offsets: np.ndarray,
    shard_size: int,
    n_entries: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and ``shard``, listing the ``cells`` to probe in that shard."""
    cell_sizes = np.diff(offsets).tolist()
    vectors = _to_scaled_matrix(
        queries["embedding"], sum(codebook.shape[1] for codebook in codebooks)
    )
    for row, subvector_dists in enumerate(
        zip(*_centroid_distances(vectors, codebooks))
    ):
        cells, n_candidates = [], 0
        for cell in filter(cell_sizes.__getitem__, cells_by_distance(*subvector_dists)):
            cells.append(cell)
            if (n_candidates := n_candidates + cell_sizes[cell]) >= n_entries:
                break
        cells = np.sort(np.array(cells, np.int32))
        first_shard = offsets[cells] // shard_size
        spans = sizes_to_offsets(
            (offsets[cells + 1] - 1) // shard_size - first_shard + 1
        )
        shards, starts = np.unique(
            first_shard[offsets_to_segment_ids(spans)] + places(spans),
            return_index=True,
        )
        shard_cells = pa.ListArray.from_arrays(
            np.append(starts, spans[-1]), cells[offsets_to_segment_ids(spans)]
        )
        query_rows = queries.take(np.full(len(shards), row))
        yield query_rows.append_column("shard", pa.array(shards)).append_column(
            "cells", shard_cells
        )


def _find_nearest(
    queries: pa.Table, entries: pa.Table, masks, dimension: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches among the entries selected by its mask in ``masks``."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(entries["embedding"], dimension)
    norms = np.sqrt(np.square(vectors).sum(axis=1))
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    query_rows = zip(
        queries["vec_id"].to_numpy(),
        _to_scaled_matrix(queries["embedding"], dimension),
        masks,
    )
    for query_id, query, mask in query_rows:
        rows = np.flatnonzero(mask & (ids != query_id))
        query_norm = np.sqrt(np.square(query).sum())
        if len(rows) > k:
            # Prefilter only: matrix product rounding varies by position, and equal vectors must tie.
            approx_scores = vectors[rows] @ query / (norms[rows] * query_norm)
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -k)[-k] - ROUNDING_TOLERANCE
            ]
        scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * query_norm)
        top_k = np.lexsort((ids[rows], -scores))[:k]
        matches.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda component: component != 0)
    if dimension is not None:
        is_valid &= F.size("embedding") == dimension
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_valid)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def _to_scaled_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Return a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    values = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimension)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _centroid_distances(vectors: np.ndarray, codebooks: Codebooks) -> list[np.ndarray]:
    return list(
        map(_squared_distances, _split_subvectors(_l2_normalize(vectors)), codebooks)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which preserves centroid order."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first distinct points of the shuffled input."""
    distinct_indices = np.sort(np.unique(points.sum(axis=1), return_index=True)[1])
    centroids = points[np.resize(distinct_indices, n_centroids)]
    for _ in range(KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_centroids)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
