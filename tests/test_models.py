"""Test that models beat the majority-class baseline on test data and that tuning avoids leakage."""

from datetime import date, datetime
from statistics import fmean, pstdev

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from siltwind.jobs import monitoring, training
from siltwind.jobs.model_input import store_sets
from siltwind.ml import metrics, models
from siltwind.ml.datasets import examples
from siltwind.ml.search import BoostingGrid, ForestGrid
from siltwind.ml.splits import with_split
from siltwind.plans import modelling, readings, streams
from siltwind.schemas import MEASURES
from siltwind.sources.inputs import read_table
from siltwind.storage.files import MissingInputError
from tests.support import assert_tables_equal, make_input_table, land_file, values

SMALL_FOREST = models.Forest(max_depth=3, n_trees=3)


@pytest.fixture(scope="module")
def split(spark, medium_data):
    return with_split(examples(read_table(spark, medium_data, "model_archive")))


@pytest.fixture(scope="module")
def pass_mark(split):
    """Return the accuracy threshold: the majority-class baseline plus three percentage points."""
    return 1 - split.agg(F.avg("label")).first()[0] + 0.03


def assert_ranked(rows, score_col, *tiebreak_cols):
    rows = sorted(
        rows, key=lambda row: (-row[score_col], *(row[name] for name in tiebreak_cols))
    )
    assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
    return rows


@pytest.mark.parametrize(
    "plan",
    [
        modelling.tree_predictions,
        modelling.forest_predictions,
        modelling.boosting_predictions,
    ],
)
def test_predictions_meet_test_set_thresholds(
    spark, medium_data, split, pass_mark, plan
):
    scored_df = plan(spark, medium_data).withColumnRenamed(
        "probability_1", "probability"
    )
    scored_df = spark.createDataFrame(scored_df.toArrow())
    assert values(scored_df, *scored_df.columns[:3]) == values(
        split, *scored_df.columns[:3]
    )
    valid_condition = (
        "probability BETWEEN 0 AND 1 AND prediction = int(probability > 0.5)"
    )
    assert scored_df.where(valid_condition).count() == split.count()
    by_features = scored_df.join(split, "sample_id").groupBy(*MEASURES)
    assert values(by_features.agg(F.count_distinct("probability").alias("n")), "n")[
        -1
    ] == (1,)

    test_df = scored_df.where("split = 'test'")
    assert metrics.accuracy(test_df, []).first().accuracy >= pass_mark
    assert metrics.roc_auc(test_df, "probability").first().auc >= 0.8


def test_leaf_probability_equals_training_positive_rate(spark, troubled_data):
    train_df = modelling.tree_predictions(spark, troubled_data).where("split = 'train'")
    leaves = train_df.groupBy("leaf", "probability").agg(F.avg("label")).collect()
    assert len({leaf for leaf, _, _ in leaves}) == len(leaves) <= 8
    assert all(
        probability == pytest.approx(mean_label)
        for _, probability, mean_label in leaves
    )


def test_out_of_bag_votes_estimate_test_accuracy(spark, medium_data, split, pass_mark):
    pdf = modelling.out_of_bag_score(spark, medium_data).toPandas()
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    assert len(pdf) == split.count()
    assert set(test_pdf.n_voters) == {100} and 34 <= train_pdf.n_voters.mean() <= 40
    (oob_accuracy,) = set(pdf.oob_accuracy)
    assert oob_accuracy == pytest.approx(
        (train_pdf.label == train_pdf.prediction).mean()
    )
    assert oob_accuracy == pytest.approx(
        (test_pdf.label == test_pdf.prediction).mean(), abs=0.04
    )
    assert oob_accuracy >= pass_mark


def test_deeper_trees_improve_training_accuracy_and_overfit(
    spark, medium_data, pass_mark
):
    sweep_pdf = (
        modelling.depth_sweep(spark, medium_data).orderBy("max_depth").toPandas()
    )
    assert sweep_pdf.max_depth.tolist() == list(range(1, 50))
    assert sweep_pdf.supported.equals(sweep_pdf.max_depth <= 30)
    assert sweep_pdf.supported.equals(sweep_pdf.test_accuracy.notna())
    sweep_pdf = sweep_pdf[sweep_pdf.supported]
    assert sweep_pdf.train_accuracy.is_monotonic_increasing
    assert sweep_pdf.test_accuracy.max() > max(
        pass_mark, sweep_pdf.test_accuracy.iloc[-1]
    )


def test_validation_curve_ends_at_fully_grown_tree(
    spark, medium_data, split, pass_mark
):
    curve_pdf = (
        modelling.depth_curve(spark, medium_data)
        .orderBy("max_depth")
        .dropna()
        .toPandas()
    )
    folds_pdf = modelling.tree_fold_scores(spark, medium_data).toPandas()
    assert (
        curve_pdf.train_mean.is_monotonic_increasing
        and curve_pdf.test_mean.max() >= pass_mark
    )
    assert set(curve_pdf.n_rows) == {folds_pdf.n_rows.sum()} == {split.count()}
    expected_stats = pytest.approx(
        (fmean(folds_pdf.accuracy), pstdev(folds_pdf.accuracy))
    )
    assert (curve_pdf.test_mean.iloc[-1], curve_pdf.test_std.iloc[-1]) == expected_stats
    assert (folds_pdf.mean_accuracy[0], folds_pdf.spread[0] / 2) == expected_stats
    assert len(folds_pdf) == 5 and folds_pdf.mean_accuracy[0] >= 0.72


def test_forest_grid_search_ranks_all_valid_candidates(
    spark, medium_data, split, pass_mark
):
    rows = modelling.train_model(spark, medium_data).collect()
    invalid = [(row.max_features, *row[4:]) for row in rows if row.status == "invalid"]
    assert invalid == [(0, None, None, None)] * 5
    valid = [row for row in rows if row.status == "ok"]
    ranked = assert_ranked(valid, "mean_accuracy", "max_depth", "max_features")
    assert len(ranked) == 20 and ranked[0].mean_accuracy >= pass_mark
    assert all(
        row.mean_accuracy == pytest.approx(sum(row.fold_accuracy) / 10) for row in valid
    )
    assert {row.n_train for row in rows} == {split.where("split = 'train'").count()}


def test_random_search_refits_only_best_candidate(spark, medium_data, pass_mark):
    rows = modelling.tune_tree(spark, medium_data).collect()
    ranked = assert_ranked(rows, "mean_accuracy", "draw")
    assert min(ranked[0].mean_accuracy, ranked[0].test_accuracy) >= pass_mark
    assert [row.test_accuracy for row in ranked[1:]] == [None] * 9


def test_boosting_search_refits_only_best_candidate(spark, medium_data, pass_mark):
    rows = modelling.tune_boosting(spark, medium_data).collect()
    best, *others = assert_ranked(
        rows, "mean_auc", "max_depth", "n_trees", "learning_rate"
    )
    assert (
        best.mean_auc >= 0.83
        and min(best.train_accuracy, best.test_accuracy) >= pass_mark
    )
    assert [(row.train_accuracy, row.test_accuracy) for row in others] == [
        (None, None)
    ] * 95


def test_tuned_boosting_model_can_be_saved_and_evaluated(spark, small_data, lake):
    split_df = store_sets(lake, read_table(spark, small_data, "model_archive").dropna())
    grid = BoostingGrid([2], [3], [0.1])
    best = training.tune_boosting(
        split_df, grid, n_folds=2, model_folder=lake.model_folder
    ).first()
    scores_df = training.evaluate_model(spark, lake.model_folder, lake.sets.path)
    expected = [("test", best.test_accuracy), ("train", best.train_accuracy)]
    assert values(scores_df, "split", "accuracy") == expected


def test_held_out_rows_do_not_leak_into_search_or_refit(spark, small_data, lake):
    split = with_split(examples(read_table(spark, small_data, "model_archive")))
    corrupted_df = split.withColumns(
        {
            name: F.expr(f"IF(split = 'test', 1 - {name}, {name})")
            for name in ("label", "hum_out")
        }
    )

    def tune_and_predict(df):
        forest_df = training.train_model(
            df, lake.model_folder, ForestGrid([2, 4], [2, 6], 5), 3
        )
        boosting_df = training.tune_boosting(df, BoostingGrid([1, 2], [2, 4], [0.1]), 3)
        tree_df = training.tune_tree(df, n_draws=2, n_folds=3)
        scored_df = models.predict(models.load_model(spark, lake.model_folder), split)
        return [
            values(table.drop("test_accuracy"))
            for table in (forest_df, boosting_df, tree_df, scored_df)
        ]

    assert tune_and_predict(corrupted_df) == tune_and_predict(split)


def test_model_comparison_uses_same_split_for_all_models(spark, medium_data, pass_mark):
    pdf = modelling.compare_models(spark, medium_data).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert sorted(test_pdf.model) == ["boosting", "forest", "knn", "tree"]
    assert (
        len(pdf) == 8
        and len(pdf[["split", "n_rows", "n_positive"]].drop_duplicates()) == 2
    )
    assert (
        test_pdf.accuracy.min() >= pass_mark
        and test_pdf.accuracy.max() >= pass_mark + 0.02
    )


def test_confusion_matrix_matches_saved_model_metrics(spark, medium_data, pass_mark):
    tn, fp, fn, tp = modelling.forest_confusion(spark, medium_data).collect()
    test_metrics = (
        modelling.evaluate_model(spark, medium_data).where("split = 'test'").first()
    )
    assert (tn.n_label, tp.n_label) == (tn.n + fp.n, fn.n + tp.n)
    assert (test_metrics.n_correct, test_metrics.n_positive) == (
        tn.n + tp.n,
        tp.n_label,
    )
    assert test_metrics.accuracy >= pass_mark


def test_spot_check_scores_only_test_rows(spark, medium_data, split, pass_mark):
    scored_df = modelling.spot_check(spark, medium_data, n=200)
    assert (
        scored_df.join(split.where("split = 'test'"), "sample_id", "left_semi").count()
        == 200
    )
    assert metrics.accuracy(scored_df, []).first().accuracy >= pass_mark


def test_wind_and_humidity_have_highest_feature_importance(spark, medium_data):
    rows = modelling.feature_importances(spark, medium_data).collect()
    ranked = assert_ranked(rows, "importance", "feature")
    assert {row.feature for row in ranked[:3]} == {
        "hum_out",
        "wind_speed_avg",
        "wind_speed_hi",
    }
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_save_and_load_preserves_predictions(spark, troubled_data):
    rows = modelling.model_before_and_after_saving(spark, troubled_data).collect()
    assert len({row.probability_after for row in rows}) > 2
    assert all(row[2:4] == row[4:6] for row in rows)


def test_batch_and_streaming_daily_scores_match(spark, small_data):
    scores = modelling.daily_exceedance(spark, small_data)
    assert_tables_equal(streams.scored_days(spark, small_data), scores)
    daily_df = readings.daily_weather(spark, small_data).drop("n_readings")
    assert_tables_equal(scores.select(daily_df.columns), daily_df)
    scores = scores.toPandas()
    assert scores.probability.isna().equals(scores[list(MEASURES)].isna().any(axis=1))
    negative_pdf, positive_pdf = (
        scores[scores.prediction == label] for label in (0, 1)
    )
    assert positive_pdf.wind_speed_avg.mean() > negative_pdf.wind_speed_avg.mean()
    assert positive_pdf.hum_out.mean() < negative_pdf.hum_out.mean()


def test_forest_is_independent_of_input_partitioning(split):
    input_dfs = (split, split.repartition(3))
    model_a, model_b = (models.fit_forest(df, SMALL_FOREST) for df in input_dfs)
    assert values(models.predict(model_a, split)) == values(
        models.predict(model_b, split)
    )


def test_forest_is_independent_of_cluster_size(split, monkeypatch):
    def fit_and_describe(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        return (
            models.fit_forest(split, SMALL_FOREST)
            .stages[-1]
            .toDebugString.splitlines()[1:]
        )

    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 1_000)
    assert fit_and_describe(2) == fit_and_describe(1_000)


def test_failed_save_preserves_existing_model(spark, lake, split):
    model = models.fit_tree(split)
    models.save_model(spark, model, lake.model_folder, {"name": "served"})
    with pytest.raises(TypeError):
        models.save_model(
            spark, models.fit_tree(split, 1), lake.model_folder, {"name": object()}
        )
    assert models.load_model_metadata(spark, lake.model_folder)["name"] == "served"
    loaded_model = models.load_model(spark, lake.model_folder)
    assert loaded_model.stages[-1].totalNumNodes == model.stages[-1].totalNumNodes > 3


def test_tuned_model_confusion_matrices_match_best_model_predictions(
    spark, lake, split
):
    grid = ForestGrid([2, 4], [1, 5], n_trees=5)
    confusion_df = training.evaluate_tuned_models(
        split, n_draws=2, tree_folds=2, grid=grid, forest_folds=2
    )
    confusion_pdf = confusion_df.toPandas()
    n_correct = (
        confusion_pdf[confusion_pdf.label == confusion_pdf.prediction]
        .groupby("model")
        .n.sum()
    )
    test_df = split.where("split = 'test'")
    assert len(confusion_pdf) == 8 and confusion_pdf.n.sum() == 2 * test_df.count()
    best_tree = (
        training.tune_tree(split, n_draws=2, n_folds=2).where("rank = 1").first()
    )
    assert n_correct["tree"] / test_df.count() == best_tree.test_accuracy
    best_params = next(confusion_pdf[confusion_pdf.model == "forest"].itertuples())
    forest = models.fit_forest(
        split.where("split = 'train'"),
        grid.forest(best_params.max_depth, best_params.max_features, 42),
    )
    assert (
        n_correct["forest"]
        == models.predict(forest, test_df).where("label = prediction").count()
    )


def make_measures_with_gust(gust, **overrides):
    return dict.fromkeys(MEASURES, 1) | {"wind_speed_hi": gust} | overrides


def test_backtest_trains_only_on_results_available_at_cutoff(spark):
    # High gusts predict dust in 2020. The relationship is reversed for samples taken too late
    # in that year for their results to be available at training time.
    history = [(date(2020, 6, 1), 10, 0), (date(2020, 12, 12), 50, 200)]
    history += [(date(2020, 12, 13), 10, 200), (date(2020, 12, 13), 50, 0)] * 3
    history += [
        (date(2021, 3, 1), 10, 200),
        (date(2021, 3, 2), 50, 0),
        (date(2023, 1, 1), 10, 200),
    ]
    rows = [
        make_measures_with_gust(g, sample_id=n, fecha=day, valor=v)
        for n, (day, g, v) in enumerate(history)
    ]
    archive_df = examples(make_input_table(spark, "model_archive", rows))
    assert values(monitoring.backtest(archive_df, models.Forest.single_tree())) == [
        (2020, 0, 8, 4, None, None, None, None, None),
        (2021, 2, 2, 1, 0, 1, 1, 0, 0.0),
        (2023, 10, 1, 1, 1, 0, 0, 0, 1.0),
    ]


def test_monitoring_scores_only_samples_with_weather_data(spark, lake, tmp_path):
    weather_rows = [
        make_measures_with_gust(g, station_id=1, date_time=datetime(2022, 1, d))
        for d, g in ((1, 10), (2, 50))
    ]
    matched_samples = [
        ((1, 1), 0, False),
        ((1, 2), 0, False),
        ((1, 2), 150, False),
        ((1, 2), 9, True),
    ]
    sample_rows = [
        {
            "station_id": 1,
            "fecha": date(2022, *month_day),
            "valor": value,
            "limite_deteccion": flag,
        }
        for month_day, value, flag in [
            *matched_samples,
            ((1, 3), 200, False),
            ((2, 1), 200, False),
        ]
    ]
    land_file(tmp_path, "weather_readings", weather_rows)
    land_file(tmp_path, "dust_samples", sample_rows)
    with pytest.raises(MissingInputError, match="model"):
        monitoring.monitor_model(spark, lake.model_folder, str(tmp_path))
    train_rows = [
        make_measures_with_gust(10, sample_id=1, valor=0),
        make_measures_with_gust(50, sample_id=2, valor=200),
    ]
    model = models.fit_tree(
        examples(make_input_table(spark, "model_archive", train_rows))
    )
    models.save_model(spark, model, lake.model_folder)
    assert values(
        monitoring.monitor_model(spark, lake.model_folder, str(tmp_path))
    ) == [
        (1, date(2022, 1, 1), 4, 3, 1, 1, 1, 0, 1, 2 / 3, 1 / 3),
        (1, date(2022, 2, 1), 1, 0, 0, 0, 0, 0, 0, None, None),
    ]


def test_fit_accepts_single_class_but_rejects_empty_input(split):
    model = models.fit_forest(split.where("label = 0"), SMALL_FOREST)
    assert values(models.predict(model, split).select("probability").distinct()) == [
        (0.0,)
    ]
    with pytest.raises(ValueError, match="no rows"):
        models.fit_tree(split.limit(0))


def test_evaluation_error_identifies_missing_input(spark, small_data, lake, split):
    with pytest.raises(MissingInputError, match="model"):
        training.evaluate_model(spark, lake.model_folder, lake.sets.path)
    models.save_model(spark, models.fit_tree(split), lake.model_folder)
    with pytest.raises(MissingInputError, match="train set"):
        training.evaluate_model(spark, lake.model_folder, lake.sets.path)
    store_sets(lake, read_table(spark, small_data, "model_archive"), test_share=0)
    scores_df = training.evaluate_model(spark, lake.model_folder, lake.sets.path)
    assert values(scores_df, "split") == [("train",)]
