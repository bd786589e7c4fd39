"""Deterministic train/test splits, folds and samples, independent of row order and file layout."""

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import SEED, TEST_FRACTION
from siltwind.operators.ordering import SortKeys, first_rows, with_row_number

LABELS = (0, 1)
SPLITS = ("train", "test")
DATE_ORDER = ("fecha", "sample_id")

SHUFFLE_KEY_BITS = 64
BITS_PER_PASS = 12


def ticket(seed: int) -> Column:
    """Return a seeded hash of ``sample_id``, used as a collision-free random sort key."""
    return F.xxhash64(F.lit(seed), F.col("sample_id").cast("bigint"))


def with_split(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split`` column with the values ``train`` and ``test``.

    Exactly ``test_share`` of each label's rows, rounded half up, go to the test set: those with the
    lowest hashes. Once each label's cutoff hash is known the split is a comparison, so the rows are
    neither sorted nor shuffled.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    hashes_df = df.select("label", ticket(seed).alias("ticket"))
    is_test = F.lit(False)
    for label, cutoff in _find_test_cutoffs(
        hashes_df, Fraction(str(test_share))
    ).items():
        is_test |= (F.col("label") == label) & (ticket(seed) <= cutoff)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows of the training set."""
    return df.filter(F.col("split") == "train")


def with_class_rank(df: DataFrame, order_by: SortKeys = DATE_ORDER) -> DataFrame:
    """Add ``class_rank``, the zero-based row number within each label, and ``class_size``."""
    class_sizes = df.agg(
        *(F.count_if(F.col("label") == label) for label in LABELS)
    ).first()
    ranked_df = with_row_number(df, "class_rank", order_by, by=["label"])
    return ranked_df.withColumn("class_size", F.get(F.lit(list(class_sizes)), "label"))


def fold_of_rank(n_folds: int) -> Column:
    """Bucket each label's ranks into contiguous folds whose sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"cross-validation takes at least two folds, not {n_folds}")
    return F.expr(f"CAST(class_rank * {n_folds} DIV class_size AS INT)")


def with_folds(
    df: DataFrame, n_folds: int, order_by: SortKeys = DATE_ORDER
) -> DataFrame:
    """Add a stratified ``fold``: contiguous blocks of each label's rows, sorted by ``order_by``."""
    ranked_df = with_class_rank(df, order_by)
    return ranked_df.withColumn("fold", fold_of_rank(n_folds)).drop(
        "class_rank", "class_size"
    )


def train_validation_splits(
    df: DataFrame, n_folds: int
) -> list[tuple[DataFrame, DataFrame]]:
    """Return a (train, validation) pair of DataFrames for each fold."""
    fold = F.col("fold")
    return [(df.filter(fold != i), df.filter(fold == i)) for i in range(n_folds)]


def sample_rows(df: DataFrame, n: int = 1, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows without replacement, numbered from 1 in ``draw``."""
    return first_rows(df, n, [ticket(seed)], "draw", start=1)


def _find_test_cutoffs(hashes_df: DataFrame, test_fraction: Fraction) -> dict[int, int]:
    """For each label with test rows, find the inclusive hash cutoff that selects its exact quota.

    Uses radix select. Each pass buckets hashes by their next leading bits, at most 4,096 buckets
    per label, and the next pass considers only the bucket that contains the cutoff.
    """
    cutoffs = {}
    quotas = None
    shift = SHUFFLE_KEY_BITS
    while True:
        shift = max(shift - BITS_PER_PASS, 0)
        buckets = sorted(
            hashes_df.groupBy("label", F.shiftright("ticket", shift).alias("prefix"))
            .agg(F.count("*").alias("n"), F.min("ticket"), F.max("ticket"))
            .collect()
        )
        if quotas is None:
            class_sizes = {
                label: sum(row.n for row in buckets if row.label == label)
                for label in LABELS
            }
            quotas = {
                label: math.floor(test_fraction * n + Fraction(1, 2))
                for label, n in class_sizes.items()
            }
        bucket_filters = {}
        for label, _, n, min_hash, max_hash in buckets:
            if quotas[label] == 0 or label in bucket_filters:
                continue
            if n <= quotas[label]:
                cutoffs[label], quotas[label] = max_hash, quotas[label] - n
            elif quotas[label] == 1 or min_hash == max_hash:
                cutoffs[label], quotas[label] = min_hash, 0
            else:
                in_bucket = F.col("ticket").between(min_hash, max_hash)
                bucket_filters[label] = (F.col("label") == label) & in_bucket
        if not bucket_filters:
            return cutoffs
        hashes_df = hashes_df.filter(reduce(or_, bucket_filters.values()))
