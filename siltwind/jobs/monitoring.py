"""Backtest and monitor model predictions against out-of-sample laboratory results."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.defaults import LAB_DELAY_DAYS, PM10_LIMIT
from siltwind.ml import models
from siltwind.ml.datasets import with_label
from siltwind.ml.metrics import confusion_counts
from siltwind.ml.models import Forest
from siltwind.ml.stored import StoredForests
from siltwind.operators.daily import daily_weather, with_weather
from siltwind.operators.samples import filter_measured
from siltwind.schemas import BIGINT, DOUBLE, INT, MEASURES, STATION_DAY_KEYS, record
from siltwind.sources.inputs import read_table
from siltwind.storage.scratch import materialize
from siltwind.storage.tables import create_small_dataframe

COUNT_COLUMNS = ("n_train", "n_rows", "n_positive", "tp", "fp", "fn", "tn")
BACKTEST_SCHEMA = record(
    year=INT, **dict.fromkeys(COUNT_COLUMNS, BIGINT), accuracy=DOUBLE
)


def backtest(
    examples: DataFrame, forest: Forest, delay_days: int = LAB_DELAY_DAYS
) -> DataFrame:
    """Score each year with a forest trained on rows dated at least ``delay_days`` before it starts.

    Years whose training data lacks either class report row counts but no confusion counts.
    """
    spark = examples.sparkSession
    dated = materialize(examples.dropna(subset="fecha"), "examples")
    daily_counts = (
        dated.groupBy("fecha", "label").agg(F.count("*").alias("n")).collect()
    )

    reports, train_sets, test_sets = {}, [], []
    for year in sorted({row.fecha.year for row in daily_counts}):
        train_cutoff = date(year, 1, 1) - timedelta(days=delay_days)
        train_counts = [row for row in daily_counts if row.fecha <= train_cutoff]
        reports[year] = {
            "year": year,
            "n_train": sum(row.n for row in train_counts),
            "n_rows": sum(row.n for row in daily_counts if row.fecha.year == year),
            "n_positive": sum(
                row.n * row.label for row in daily_counts if row.fecha.year == year
            ),
        }
        if len({row.label for row in train_counts}) == 2:
            train_sets.append(dated.filter(F.col("fecha") <= train_cutoff))
            test_sets.append(dated.filter(F.year("fecha") == year))
    if train_sets:
        predictions = StoredForests.fit(train_sets, [forest]).predict(test_sets)
        by_year = predictions.groupBy(F.year("fecha").alias("year"))
        for counts in by_year.agg(*confusion_counts()).collect():
            reports[counts.year] |= counts.asDict()
    return create_small_dataframe(spark, list(reports.values()), BACKTEST_SCHEMA)


def monitor_model(
    spark: SparkSession, model_folder: str, data_dir: str, threshold: float = PM10_LIMIT
) -> DataFrame:
    """Compare the saved model's daily predictions with measured samples by station and month.

    Samples with a missing feature count only toward ``n_samples``. Only days with samples are
    scored, and no model is trained. Raises ``MissingInputError`` if there is no saved model.
    """
    model = models.load_model(spark, model_folder)
    samples = filter_measured(read_table(spark, data_dir, "dust_samples")).dropna(
        subset="fecha"
    )
    weather = daily_weather(read_table(spark, data_dir, "weather_readings"))
    examples = with_label(with_weather(samples, weather, "left"), threshold)
    examples = materialize(
        examples.select(*STATION_DAY_KEYS, *MEASURES, "label"), "sampled-days"
    )
    is_scored = F.col("prediction").isNotNull()
    return (
        models.predict(model, examples)
        .groupBy("station_id", F.trunc("fecha", "month").alias("month"))
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(is_scored).alias("n_scored"),
            F.count_if(is_scored & (F.col("label") == 1)).alias("n_positive"),
            *confusion_counts(),
            F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier"),
        )
    )
