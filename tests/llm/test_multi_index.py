"""Multi-index search is exact when exhaustive and meets its recall target otherwise."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siltwind.llm import multi_index, plans
from tests.support import get_data_folder, values


def make_vectors_df(spark, vectors):
    columns = {
        "vec_id": pa.array(range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(("cell", "shard"), columns["vec_id"]))
    )


def brute_force_knn(matrix, query_ids, k):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (normalized * normalized[query_id]).sum(axis=1)
        neighbors = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        for rank, vec_id in enumerate(neighbors, 1):
            yield query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-12)


def compute_recall(results, ground_truth):
    true_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(
        true_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(true_pairs)


def test_cells_are_ordered_by_summed_distance():
    first_distances, second_distances = np.random.default_rng(0).random((2, 9))
    expected = np.argsort(
        np.add.outer(first_distances, second_distances).ravel()
    ).tolist()
    assert (
        list(multi_index.cells_by_distance(first_distances, second_distances))
        == expected
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(1).normal(size=(4_500, 7))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, matrix.tolist())
    neighbors_df = multi_index.search(
        multi_index.build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        len(matrix),
    )
    assert values(neighbors_df) == list(
        brute_force_knn(matrix, range(0, len(matrix), 10), 5)
    )


def test_clustered_vectors_reach_target_recall_with_few_entries(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.2, (4_000, 16)
    )
    vectors_df = make_vectors_df(spark, matrix.tolist())
    index = multi_index.build_index(vectors_df, fit_rows=1_000)
    n_entries = multi_index.entries_for_recall(index, 5)
    results = values(
        multi_index.search(index, vectors_df.filter("vec_id % 20 = 0"), 5, n_entries)
    )
    assert index.cell_sizes.sum() == 4_000 and n_entries < 400
    assert (
        compute_recall(results, brute_force_knn(matrix, range(0, 4_000, 20), 5)) >= 0.9
    )


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    vectors_df = make_vectors_df(
        spark, [[1e300, 0], [3e-300, 4e-300], [-2, 0], *invalid_vectors]
    )
    index = multi_index.build_index(vectors_df)
    neighbors_df = multi_index.search(
        index, vectors_df, 5, multi_index.entries_for_recall(index, 5)
    )
    assert values(neighbors_df) == list(
        brute_force_knn(np.array([[1, 0], [3, 4], [-2, 0]]), range(3), 5)
    )


@pytest.mark.parametrize("indexed", [[], [[1.0, 2.0]]])
def test_query_without_candidates_returns_no_rows(spark, indexed):
    index = multi_index.build_index(make_vectors_df(spark, indexed))
    n_entries = multi_index.entries_for_recall(index, 5)
    assert (
        values(
            multi_index.search(
                index, make_vectors_df(spark, [[1.0, 2.0]]), 5, n_entries
            )
        )
        == []
    )


def test_find_nearest_embeddings_has_high_recall(spark):
    table = pq.read_table(f"{get_data_folder('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(table["embedding"].to_pylist())
    ground_truth = list(brute_force_knn(matrix, range(0, len(matrix), 50), 5))
    results = values(plans.find_nearest_embeddings(spark, get_data_folder("sf0.1")))
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) >= 0.9
    )
