"""Test the nearest-neighbor spatial join against a brute-force pairwise search."""

import numpy as np
import pytest

from siltwind.ml.datasets import examples
from siltwind.ml.neighbors import nearest_neighbor
from siltwind.plans import modelling, readings
from siltwind.schemas import MEASURES
from siltwind.sources.inputs import read_table
from tests.support import values

SCHEMA = ", ".join(
    [*(f"{name} double" for name in MEASURES), "sample_id bigint", "label int"]
)


def make_points_df(spark, points):
    rows = [
        (*point, sample_id, sample_id % 2)
        for sample_id, point in enumerate(points.tolist())
    ]
    return spark.createDataFrame(rows, SCHEMA)


def compute_pairwise_distances(queries, candidates):
    diffs = np.array(queries, float)[:, None] - np.array(candidates, float)
    return np.sqrt(sum(diffs[..., axis] ** 2 for axis in range(len(MEASURES))))


@pytest.mark.parametrize("group_rows", [100, 200_000])
def test_nearest_neighbor_is_exact_with_ties_duplicates_and_outliers(spark, group_rows):
    rng = np.random.default_rng(0)
    candidates = rng.integers(0, [9, 9, 1, 9, 9], size=(2_400, 5)).astype(float)
    queries = rng.integers(0, 18, size=(900, 5)) / 2
    candidates[::3], queries[::3], queries[1] = 4.0, 2.5, 1e6
    distances = compute_pairwise_distances(queries, candidates)

    neighbors_df = nearest_neighbor(
        make_points_df(spark, queries),
        make_points_df(spark, candidates),
        group_rows=group_rows,
    )
    assert values(
        neighbors_df, "sample_id", "neighbor_id", "distance", "prediction"
    ) == [
        (i, row.argmin(), row.min(), row.argmin() % 2)
        for i, row in enumerate(distances)
    ]


def test_query_without_candidates_gets_null_neighbor(spark):
    df = make_points_df(spark, np.eye(5)[:2])
    columns = ("sample_id", "neighbor_id", "distance", "prediction")
    assert values(
        nearest_neighbor(df, df.where("label = 1"), by=["label"]), *columns
    ) == [
        (0, None, None, None),
        (1, 1, 0.0, 1),
    ]
    assert values(nearest_neighbor(df, df.limit(0)), "neighbor_id") == [
        (None,),
        (None,),
    ]


def test_predictions_use_nearest_training_sample(spark, medium_data):
    archive_df = examples(read_table(spark, medium_data, "model_archive")).drop("label")
    results = modelling.neighbor_predictions(spark, medium_data).join(
        archive_df, "sample_id", "right"
    )
    results = results.orderBy("sample_id").toPandas()
    train_pdf = results[results.split == "train"]
    distances = compute_pairwise_distances(
        results[list(MEASURES)], train_pdf[list(MEASURES)]
    )
    nearest_pdf = train_pdf.iloc[distances.argmin(axis=1)]
    assert results.distance.tolist() == distances.min(axis=1).tolist()
    assert results.neighbor_id.tolist() == nearest_pdf.sample_id.tolist()
    assert results.prediction.tolist() == nearest_pdf.label.tolist()


def test_every_complete_day_gets_approximate_neighbor_within_tolerance(
    spark, medium_data
):
    archive_pdf = examples(read_table(spark, medium_data, "model_archive")).toPandas()
    days = readings.daily_weather(spark, medium_data).dropna()
    neighbors_df = modelling.days_by_near_sample(spark, medium_data)
    days = days.join(neighbors_df, ["station_id", "fecha"], "full").toPandas()
    distances = compute_pairwise_distances(
        days[list(MEASURES)], archive_pdf[list(MEASURES)]
    )
    neighbor_idx = archive_pdf.set_index("sample_id").index.get_indexer(
        days.neighbor_id
    )
    assert days.distance.tolist() == pytest.approx(
        distances[np.arange(len(days)), neighbor_idx]
    )
    assert days.prediction.tolist() == archive_pdf.label[neighbor_idx].tolist()
    assert (days.distance <= 1.1 * distances.min(axis=1) + 1e-9).all()
