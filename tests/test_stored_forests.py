"""Tests that table-backed forests match MLlib and that stage count does not grow with forest count."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from siltwind.defaults import AS_OF
from siltwind.jobs import daily_run, monitoring, training
from siltwind.ml import growth, models, search, stored
from siltwind.ml.models import Forest
from siltwind.ml.splits import train_rows, with_split
from siltwind.ml.stored import StoredForests
from siltwind.plans import modelling
from siltwind.storage.scratch import materialize
from tests.support import collect_stage_metrics, values

# MLlib runs two Spark stages per tree level for each fit.
STAGE_LIMIT = 110


@pytest.fixture(scope="module")
def split(spark):
    """Return eight years of synthetic samples where dust rises with gusts and falls with humidity."""
    samples_df = spark.range(2_000).selectExpr(
        "id AS sample_id",
        "make_date(2010 + id % 8, 6, 1) AS fecha",
        "pmod(hash(id, 1), 900) / 30 AS temp_out",
        "double(pmod(hash(id, 2), 80)) AS hum_out",
        "greatest(pmod(hash(id, 3), 2000) - 1400, 0) / 10 AS rainfall_mm",
        "5D AS wind_speed_avg",
        "pmod(hash(id, 4), 100) AS wind_speed_hi",
        "int(wind_speed_hi - hum_out / 2 + pmod(hash(id, 5), 60) > 80) AS label",
    )
    return materialize(with_split(samples_df), "samples")


def run_within_stage_limit(spark, action):
    results = []
    task_counts = collect_stage_metrics(
        spark, lambda: results.append(action()), "numCompleteTasks"
    )
    assert sum(n > 0 for n in task_counts) < STAGE_LIMIT
    return results[0]


@pytest.mark.parametrize(
    ("branch_cells", "options"),
    [
        (10_000, {}),
        (300, {"n_bins": 32, "min_samples_leaf": 3, "criterion": "entropy"}),
    ],
)
def test_stored_tree_predictions_match_mllib(split, monkeypatch, branch_cells, options):
    monkeypatch.setattr(growth, "BRANCH_CELLS", branch_cells)
    monkeypatch.setattr(growth, "BLOCK_CELLS", 400)
    monkeypatch.setattr(stored, "TILE_CELLS", 700)
    stored_model = StoredForests.fit(
        [train_rows(split)], [Forest.single_tree(**options)]
    )
    predictions = stored_model.predict([split], [3, 12]).collect()
    for depth in (3, 12):
        model = models.fit_forest(
            train_rows(split), Forest.single_tree(max_depth=depth, **options)
        )
        expected = dict(
            values(models.predict(model, split), "sample_id", "probability")
        )
        actual = {
            row.sample_id: row.probability
            for row in predictions
            if row.max_depth == depth
        }
        assert actual == pytest.approx(expected)


def test_stored_forest_predictions_are_independent_of_partitioning(split, monkeypatch):
    def fit_and_predict(df):
        stored_model = StoredForests.fit([train_rows(df)], [Forest(n_trees=5)])
        return values(stored_model.predict([split]), "sample_id", "probability")

    expected = fit_and_predict(split)
    monkeypatch.setattr(growth, "BRANCH_CELLS", 500)
    monkeypatch.setattr(stored, "TILE_NODES", 500)
    assert fit_and_predict(split.repartition(3)) == expected


def test_backtest_fits_all_years_within_stage_limit(spark, split):
    rows = run_within_stage_limit(
        spark, lambda: monitoring.backtest(split, Forest(10)).collect()
    )
    assert [row.accuracy is None for row in rows] == [True] + [False] * 7
    assert all(sum(row[4:8]) == row.n_rows and row.accuracy > 0.75 for row in rows[1:])


@pytest.fixture
def no_deep_trees_on_the_driver(monkeypatch):
    original_fit = RandomForestClassifier.fit

    def fit_with_depth_check(estimator, df):
        assert estimator.getMaxDepth() < 10
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_with_depth_check)


@pytest.mark.usefixtures("no_deep_trees_on_the_driver")
def test_compare_models_does_not_collect_forest_to_driver(split, monkeypatch):
    monkeypatch.setattr(models, "fit_boosting", models.fit_tree)
    forest_metrics_df = training.compare_models(split).where("model = 'forest'")
    accuracy = dict(values(forest_metrics_df, "split", "accuracy"))
    assert accuracy["train"] > 0.98 and 0.8 < accuracy["test"] < 0.95


@pytest.fixture(scope="module")
def archive_folder(split, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    archive_df = split.withColumn("valor", F.col("label") * 200.0)
    archive_df.write.parquet(str(archive_dir / "model_archive.parquet"))
    return str(archive_dir)


@pytest.mark.usefixtures("no_deep_trees_on_the_driver")
def test_full_depth_stored_forest_scores_every_sample(spark, split, archive_folder):
    scored_pdf = modelling.forest_predictions(spark, archive_folder).toPandas()
    assert sorted(scored_pdf.sample_id) == list(range(split.count()))
    assert scored_pdf.probability_1.between(0, 1).all()
    accuracy = (
        (scored_pdf.label == scored_pdf.prediction).groupby(scored_pdf.split).mean()
    )
    assert accuracy["train"] > 0.98 and 0.8 < accuracy["test"] < 0.95


def test_grid_search_fits_all_folds_and_candidates_within_stage_limit(spark, split):
    grid = search.ForestGrid(n_trees=4)
    results = run_within_stage_limit(
        spark, lambda: search.search_forests(train_rows(split), grid)
    )
    valid_candidates = [
        candidate for candidate in results if candidate["status"] == "ok"
    ]
    assert [len(candidate["fold_accuracy"]) for candidate in valid_candidates] == [
        10
    ] * 20
    assert 0.78 < search.get_best_candidate(results)["mean_accuracy"] < 0.95


@pytest.fixture
def forests_on_the_driver(monkeypatch):
    original_fit = RandomForestClassifier.fit
    tree_counts = []

    def fit_and_record_tree_count(estimator, df):
        if estimator.getNumTrees() > 1:
            tree_counts.append(estimator.getNumTrees())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_record_tree_count)
    return tree_counts


def test_daily_run_collects_only_best_forest_to_driver(
    spark, small_data, lake, forests_on_the_driver
):
    grid = search.ForestGrid([2], [1, 2], n_trees=3)
    scores_df = daily_run.run_daily(
        spark, small_data, lake.root, AS_OF, grid=grid, n_folds=2
    )
    assert scores_df.count() == 2 and forests_on_the_driver == [3]


def test_tuned_model_evaluation_collects_only_best_forest_to_driver(
    split, forests_on_the_driver
):
    grid = search.ForestGrid([2, 4], [1, 5], n_trees=3)
    result_df = training.evaluate_tuned_models(
        split, n_draws=1, tree_folds=2, grid=grid, forest_folds=2
    )
    assert result_df.count() == 8 and forests_on_the_driver == [3]


@pytest.mark.usefixtures("no_deep_trees_on_the_driver")
def test_feature_importances_are_aggregated_from_stored_forest(spark, archive_folder):
    ranked = (
        modelling.feature_importances(spark, archive_folder).orderBy("rank").collect()
    )
    importances = {row.feature: row.importance for row in ranked}
    assert (
        list(importances)[:2] == ["wind_speed_hi", "hum_out"]
        and importances["wind_speed_avg"] == 0
    )
    assert sum(importances.values()) == pytest.approx(1)


def test_stored_tree_feature_importances_match_mllib(split):
    tree = Forest.single_tree(max_depth=5)
    expected = models.fit_forest(split, tree).stages[-1].featureImportances.toArray()
    assert models.fit_forest(split, tree, as_table=True).importances() == pytest.approx(
        expected
    )
