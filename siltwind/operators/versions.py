"""Deduplication operators that keep one record version per key.

Both operators are aggregations. Each task partially aggregates its rows before the shuffle, so
keys with many duplicates do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort columns that order the versions of a result or reading from oldest to newest.
DELIVERY_ORDER = ("fetched_at", "payload_id", "position")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("chosen")
    )
    return deduplicated_df.select(*keys, "chosen.*").select(*df.columns)
