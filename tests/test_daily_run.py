"""The daily run resumes from the point of failure and completes each task exactly once."""

import pytest

from siltwind.defaults import AS_OF
from siltwind.jobs import daily_run
from siltwind.ml.datasets import examples
from siltwind.ml.models import load_model_metadata
from siltwind.ml.search import ForestGrid
from siltwind.ml.splits import with_split
from siltwind.plans import modelling
from siltwind.plans.laboratory_sql import FETCHED_SAMPLES
from siltwind.plans.model_input_sql import MODEL_INPUT_FROM_RAW
from siltwind.plans.polling_sql import REBUILT_READINGS
from siltwind.sources.inputs import read_table
from siltwind.sources.services import recorded_lab_service
from tests.support import assert_tables_equal, run_duckdb_query, values

TASK_DEPENDENCIES = {
    "land_lab_replies": [],
    "clean_samples": ["land_lab_replies"],
    "clean_history": [],
    "update_weather": ["clean_history"],
    "publish_model_input": ["clean_samples", "update_weather"],
    "store_sets": ["publish_model_input"],
    "train_model": ["store_sets"],
    "evaluate_model": ["train_model"],
}


def test_run_resumed_after_each_task_failure_matches_uninterrupted_run(
    spark, lake, medium_data, monkeypatch
):
    failed_tasks, completed_tasks = [], []

    def fail_once(name, task):
        def wrapper(*args):
            assert set(TASK_DEPENDENCIES[name]) <= set(completed_tasks)
            if name not in failed_tasks:
                failed_tasks.append(name)
                raise ConnectionError
            result = task(*args)
            completed_tasks.append(name)
            return result

        return wrapper

    def run():
        grid = ForestGrid(max_depths=[4, 6], max_features=[0, 2], n_trees=10)
        return daily_run.run_daily(
            spark, medium_data, lake.root, AS_OF, grid=grid, n_folds=3
        )

    for name in TASK_DEPENDENCIES:
        monkeypatch.setattr(daily_run, name, fail_once(name, getattr(daily_run, name)))
    while len(failed_tasks) < len(TASK_DEPENDENCIES):
        with pytest.raises(ConnectionError):
            run()
        assert failed_tasks[-1] not in completed_tasks
    metrics_by_split = {row.split: row for row in run().collect()}
    assert sorted(completed_tasks) == sorted(TASK_DEPENDENCIES)

    readings_df = lake.readings.read().drop("origin_id", "origin_row")
    assert_tables_equal(readings_df, run_duckdb_query(REBUILT_READINGS, medium_data))
    model_input = run_duckdb_query(MODEL_INPUT_FROM_RAW, medium_data).drop_columns(
        "label"
    )
    assert_tables_equal(lake.model_input.read().drop("position"), model_input)
    split_df = with_split(examples(spark.createDataFrame(model_input)))
    assert values(lake.sets.read(), "sample_id", "split") == values(
        split_df, "sample_id", "split"
    )

    test_metrics = metrics_by_split["test"]
    metadata = load_model_metadata(spark, lake.model_folder)
    assert (
        test_metrics.accuracy
        >= 1 - test_metrics.n_positive / test_metrics.n_rows + 0.03
    )
    assert (test_metrics.max_depth, test_metrics.max_features) == (
        metadata["max_depth"],
        2,
    )
    assert metadata["n_train"] == metrics_by_split["train"].n_rows


def test_daily_run_plan_searches_full_grid(spark, medium_data):
    test_metrics = (
        modelling.daily_run(spark, medium_data).filter("split = 'test'").first()
    )
    assert (
        test_metrics.accuracy
        >= 1 - test_metrics.n_positive / test_metrics.n_rows + 0.03
    )
    assert 10 <= test_metrics.max_depth <= 14 and 1 <= test_metrics.max_features <= 4


def test_run_fetches_lab_results_from_source(spark, lake, small_data):
    source = recorded_lab_service(read_table(spark, small_data, "lab_payloads"))
    search_kwargs = {"grid": ForestGrid([2], [2], n_trees=2), "n_folds": 2}
    daily_run.run_daily(
        spark, small_data, lake.root, AS_OF, lab_source=source, **search_kwargs
    )
    expected = run_duckdb_query(
        f"SELECT * EXCLUDE run FROM ({FETCHED_SAMPLES}) WHERE run = 'all'", small_data
    )
    assert_tables_equal(lake.samples.read().drop("limite_deteccion"), expected)
