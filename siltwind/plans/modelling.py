"""Plans that fit, tune, evaluate and apply exceedance classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.defaults import AS_OF, SEED, SERVING_MAX_DEPTH
from siltwind.functions.labels import has_all_measures
from siltwind.jobs import monitoring, training
from siltwind.jobs.daily_run import run_daily
from siltwind.jobs.model_input import store_sets
from siltwind.ml import metrics, models, rules, validation
from siltwind.ml.datasets import examples, report_incomplete, with_label
from siltwind.ml.neighbors import nearest_neighbor, nearest_train_row
from siltwind.ml.splits import sample_rows, train_rows, with_split
from siltwind.operators.daily import daily_weather
from siltwind.schemas import MEASURES, STATION_DAY_KEYS
from siltwind.sources.inputs import read_table
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import materialize

SAMPLE_COLUMNS = ("sample_id", "label", "split")
SERVED_FOREST = models.Forest(max_depth=SERVING_MAX_DEPTH)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw feeds to a saved forest and return train and test metrics."""
    return run_daily(spark, data_dir, Lake.scratch(spark).root, AS_OF)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search forests by 10-fold accuracy, refit and save the best, and return all results."""
    return training.train_model(
        _split(spark, data_dir), Lake.scratch(spark).model_folder
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the splits and a forest, then reload both and report train and test accuracy."""
    lake = Lake.scratch(spark)
    split_df = store_sets(
        lake, _read_archive(spark, data_dir).filter(has_all_measures())
    )
    models.save_model(
        spark, models.fit_forest(train_rows(split_df), SERVED_FOREST), lake.model_folder
    )
    return training.evaluate_model(spark, lake.model_folder, lake.sets.path)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four model families on the same train/test split for model selection."""
    report_incomplete(_read_archive(spark, data_dir), "archived samples")
    return training.compare_models(_split(spark, data_dir))


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a random search over 10 decision tree configurations, ranked by 5-fold accuracy."""
    return training.tune_tree(_split(spark, data_dir))


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 96 boosting configurations by 10-fold ROC AUC."""
    return training.tune_boosting(_split(spark, data_dir))


def review_tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report false negatives and false positives for the best tree and the best forest."""
    return training.evaluate_tuned_models(_split(spark, data_dir))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year, training only on the results available at the start of that year."""
    return monitoring.backtest(_read_examples(spark, data_dir), SERVED_FOREST)


def monitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a saved forest's predictions with later lab results, by station and month."""
    return monitoring.monitor_model(
        spark, save_archive_forest(spark, data_dir), data_dir
    )


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's leaf, probability and predicted class from a depth-3 tree."""
    split_df = _split(spark, data_dir)
    predictions_df = rules.apply_rules(rules.fit_rules(train_rows(split_df)), split_df)
    return predictions_df.select(*SAMPLE_COLUMNS, "leaf", "probability", "prediction")


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return depth-3 decision rules that site staff can use to predict dust from the weather."""
    return rules.rules_table(spark, rules.fit_rules(_read_examples(spark, data_dir)))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's predicted class and class probabilities from a fully grown forest."""
    split_df = _split(spark, data_dir)
    probability = F.col("probability")
    return models.predict(
        models.fit_forest(train_rows(split_df), as_table=True), split_df
    ).select(
        *SAMPLE_COLUMNS,
        (1 - probability).alias("probability_0"),
        probability.alias("probability_1"),
        "prediction",
    )


def out_of_bag_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's out-of-bag prediction and the overall out-of-bag accuracy."""
    oob_df = validation.out_of_bag_predictions(_split(spark, data_dir))
    return oob_df.select(
        *SAMPLE_COLUMNS, "n_voters", "probability", "prediction", "oob_accuracy"
    )


def boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's probability and predicted class from 100 boosted trees."""
    split_df = _split(spark, data_dir)
    predictions_df = models.predict(models.fit_boosting(train_rows(split_df)), split_df)
    return predictions_df.select(*SAMPLE_COLUMNS, "probability", "prediction")


def neighbor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's exact nearest neighbour in the training set, with its label."""
    return nearest_train_row(_split(spark, data_dir).select(*SAMPLE_COLUMNS, *MEASURES))


def days_by_near_sample(
    spark: SparkSession, data_dir: str, slack: float = 1.1
) -> DataFrame:
    """Label each complete station-day using approximate nearest neighbour search.

    The matched sample is at most ``slack`` times as far away as the exact nearest neighbour.
    """
    daily_df = daily_weather(read_table(spark, data_dir, "weather_readings")).filter(
        has_all_measures()
    )
    daily_df = materialize(daily_df.select(*STATION_DAY_KEYS, *MEASURES), "days")
    return nearest_neighbor(daily_df, _read_examples(spark, data_dir), slack=slack)


def daily_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict exceedance per station-day with a saved forest, weeks before lab results arrive."""
    readings_df = read_table(spark, data_dir, "weather_readings")
    return training.predict_days(readings_df, save_archive_forest(spark, data_dir))


def model_before_and_after_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved model with a forest and score each sample before and after reloading it."""
    df = _read_examples(spark, data_dir)
    model_dir = Lake.scratch(spark).model_folder
    models.save_model(spark, models.fit_tree(df, max_depth=1), model_dir)
    forest = models.fit_forest(df, SERVED_FOREST)
    models.save_model(spark, forest, model_dir)
    for suffix, model in (
        ("before", forest),
        ("after", models.load_model(spark, model_dir)),
    ):
        rename_map = {
            name: f"{name}_{suffix}" for name in ("probability", "prediction")
        }
        df = models.predict(model, df).withColumnsRenamed(rename_map)
    return df.drop("fecha", *MEASURES)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their random forest importance."""
    forest = models.fit_forest(train_rows(_split(spark, data_dir)), as_table=True)
    return models.feature_importances(spark, forest)


def forest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forest's test set confusion matrix to show the error types that accuracy hides."""
    split_df = _split(spark, data_dir)
    test_df = split_df.filter(F.col("split") == "test")
    forest = models.fit_forest(train_rows(split_df), SERVED_FOREST)
    return metrics.confusion_matrix(models.predict(forest, test_df))


def spot_check(
    spark: SparkSession, data_dir: str, n: int = 1, seed: int = SEED
) -> DataFrame:
    """Score ``n`` randomly sampled test rows with a forest for manual inspection."""
    split_df = _split(spark, data_dir).drop("fecha")
    sampled_df = sample_rows(
        split_df.filter(F.col("split") == "test").drop("split"), n, seed
    )
    return models.predict(
        models.fit_forest(train_rows(split_df), SERVED_FOREST), sampled_df
    )


def feature_roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each feature, using its value as the score."""
    unpivoted_df = with_label(_read_archive(spark, data_dir)).unpivot(
        "label", [*MEASURES], "feature", "value"
    )
    return metrics.roc_auc(unpivoted_df, "value", by=["feature"])


def gust_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at each gust speed threshold as a rule-based baseline."""
    return metrics.threshold_metrics(
        with_label(_read_archive(spark, data_dir)), "wind_speed_hi"
    )


def tree_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold cross-validation accuracy and its spread for a fully grown tree."""
    return validation.tree_fold_scores(_read_examples(spark, data_dir))


def neighbor_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold cross-validation accuracy and its spread for the 1-NN classifier."""
    return validation.neighbor_fold_scores(_read_examples(spark, data_dir)).drop(
        "n_positive"
    )


def depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate increasing tree depths on one holdout set to find where overfitting starts."""
    return validation.depth_sweep(_split(spark, data_dir))


def depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the depth sweep with 5-fold cross-validation to tell real differences from noise."""
    return validation.depth_curve(_read_examples(spark, data_dir))


def save_archive_forest(spark: SparkSession, data_dir: str) -> str:
    """Fit a forest on the full archive, save it to scratch storage and return its directory."""
    model_dir = Lake.scratch(spark).model_folder
    models.save_model(
        spark,
        models.fit_forest(_read_examples(spark, data_dir), SERVED_FOREST),
        model_dir,
    )
    return model_dir


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_archive")


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples(_read_archive(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(_read_examples(spark, data_dir))
