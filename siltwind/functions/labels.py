"""Column expressions for exceedance labels and weather feature completeness."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltwind.defaults import PM10_LIMIT
from siltwind.functions.numbers import is_finite, nan_to_null
from siltwind.schemas import MEASURES


def exceedance_label(threshold: float = PM10_LIMIT) -> Column:
    """Return 1 if ``valor`` is at or above the threshold, else 0. Null and NaN map to 0."""
    return F.when(nan_to_null(F.col("valor")) >= threshold, 1).otherwise(0)


def has_all_measures() -> Column:
    """Check that all five measures are non-null and finite. Never returns null."""
    conditions = (F.col(name).isNotNull() & is_finite(F.col(name)) for name in MEASURES)
    return reduce(and_, conditions)


def predicted_label(probability: Column) -> Column:
    """Return 1 if the exceedance probability is above 0.5, else 0. Null stays null."""
    return (probability > 0.5).cast("int")
