"""Labelled datasets for model training."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import PM10_LIMIT
from siltwind.functions.labels import exceedance_label, has_all_measures
from siltwind.schemas import MEASURES

log = logging.getLogger(__name__)


def with_label(samples_df: DataFrame, threshold: float = PM10_LIMIT) -> DataFrame:
    """Add a ``label`` column: 1 for an exceedance, otherwise 0."""
    return samples_df.withColumn("label", exceedance_label(threshold))


def examples(model_input_df: DataFrame, threshold: float = PM10_LIMIT) -> DataFrame:
    """Return the ID, date, features and label of every row that has all five features."""
    complete_df = with_label(model_input_df.filter(has_all_measures()), threshold)
    return complete_df.select("sample_id", "fecha", *MEASURES, "label")


def report_incomplete(df: DataFrame, description: str) -> int:
    """Log and return the number of rows that a model cannot use due to missing features."""
    n_rows, n_incomplete = df.agg(F.count("*"), F.count_if(~has_all_measures())).first()
    log.info("%d of %d %s lack a feature", n_incomplete, n_rows, description)
    return n_incomplete
