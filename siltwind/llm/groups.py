"""Group aggregations, lookup joins and sampling that are robust to key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results (sum, min, max), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

SAMPLE_HASH_RANGE = 1 << 52


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one partition.

    Rows are salted by the ``salt_by`` column. The final aggregation merges only one partial result
    per salt, and is joined back on the keys and salt. Keys must not be null.
    """
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(partials.withColumns(final_aggs), [*keys, "salt"]).drop("salt")


def salted_join(df: DataFrame, lookup: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Join to a lookup table with unique keys, replicating each row to the salts its key uses."""
    salted = _with_salt(df, salt_by)
    replicated = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "salt"]).drop("salt")


def bounded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Return up to ``n`` rows with the smallest seeded hash of ``key``, in hash order.

    The sample is independent of partitioning. Rows with large hashes are filtered out first, so
    tasks emit about ``2n`` rows in total rather than ``n`` each.
    """
    key_hash = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SAMPLE_HASH_RANGE))
    fraction = (2 * n + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * SAMPLE_HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(n)
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
