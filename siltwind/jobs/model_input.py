"""Build the model input and the training and test sets from the samples and readings tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import PM10_LIMIT, SEED, TEST_FRACTION
from siltwind.functions.labels import has_all_measures
from siltwind.ml.datasets import with_label
from siltwind.ml.splits import SPLITS, with_split
from siltwind.operators.daily import daily_weather, with_weather
from siltwind.operators.ordering import with_row_number
from siltwind.operators.samples import filter_measured
from siltwind.schemas import MEASURES
from siltwind.storage import files
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import materialize

log = logging.getLogger(__name__)


def publish_model_input(
    lake: Lake, samples: DataFrame, readings: DataFrame
) -> DataFrame:
    """Overwrite the model input with measured samples joined to their station's daily weather.

    The output is JSON Lines sorted by date, with a zero-based row number in ``position``. Samples
    without matching weather are dropped. Returns the published rows.
    """
    joined = materialize(
        with_weather(filter_measured(samples), daily_weather(readings)), "model-input"
    )
    numbered = with_row_number(joined, "position", ["fecha", "sample_id"])
    published = lake.model_input.replace(numbered)
    log.info(
        "model input: %d rows and %d columns", joined.count(), len(published.columns)
    )
    return published


def store_sets(
    lake: Lake,
    model_input: DataFrame,
    threshold: float = PM10_LIMIT,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Label and split the rows, then overwrite the training and test partitions.

    Features and label are stored in one row keyed by ``sample_id``. Returns the stored sets.
    """
    return overwrite_splits(
        lake, with_split(with_label(model_input, threshold), test_share, seed)
    )


def overwrite_splits(lake: Lake, split_rows: DataFrame) -> DataFrame:
    """Overwrite the labelled splits. Empty splits get a folder so they do not appear missing."""
    stored = lake.sets.replace(split_rows)
    folder = lake.sets.folder()
    for split in SPLITS:
        files.write_text(
            lake.spark, f"{folder}/split={split}/{files.SUCCESS_MARKER}", ""
        )
    return stored


def build_training_sets(
    lake: Lake,
    samples: DataFrame,
    readings: DataFrame,
    threshold: float = PM10_LIMIT,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write the training and test sets from measured samples with all five daily measures."""
    joined = with_weather(filter_measured(samples), daily_weather(readings), "left")
    joined = materialize(
        joined.select("sample_id", "n_readings", *MEASURES, "valor"), "samples"
    )
    has_weather = F.col("n_readings").isNotNull()
    drop_counts = joined.agg(
        F.count_if(~has_weather), F.count_if(has_weather & ~has_all_measures())
    )
    log.info(
        "training sets: %d samples lack weather and %d lack a feature",
        *drop_counts.first(),
    )
    return store_sets(
        lake, joined.filter(has_all_measures()), threshold, test_share, seed
    )
