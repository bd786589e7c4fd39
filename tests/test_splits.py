"""Tests that splits and samples are exact, unbiased, reproducible and partition-independent."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from siltwind.ml import splits
from tests.support import values


def labelled(spark, n_negative, n_positive):
    label = (F.col("id") < n_positive).cast("int")
    return (
        spark.range(n_negative + n_positive)
        .select("id", label)
        .toDF("sample_id", "label")
    )


@pytest.mark.parametrize(
    ("n_negative", "n_positive", "share", "expected"),
    [
        (80, 20, 0.3, [(0, 24), (1, 6)]),
        (5, 1, 0.3, [(0, 2)]),
        (10, 0, 0.35, [(0, 4)]),
        (0, 0, 0.3, []),
        (3, 2, 0, []),
        (3, 2, 1, [(0, 3), (1, 2)]),
        (700_005, 300_001, 0.3, [(0, 210_002), (1, 90_000)]),
    ],
)
def test_split_is_exactly_stratified_by_label(
    spark, n_negative, n_positive, share, expected
):
    split_df = splits.with_split(labelled(spark, n_negative, n_positive), share)
    assert (
        values(split_df.filter("split = 'test'").groupBy("label").count()) == expected
    )


def test_multi_pass_selection_matches_full_sort(spark, monkeypatch):
    monkeypatch.setattr(splits, "BITS_PER_PASS", 2)
    df = labelled(spark, 1_000, 0)
    expected_df = df.orderBy(splits.ticket(7)).limit(300)
    test_df = splits.with_split(df, seed=7).filter("split = 'test'")
    assert values(test_df.drop("split")) == values(expected_df)


def test_split_depends_only_on_seed(spark):
    df = labelled(spark, 14_000, 6_000)
    split_df = splits.with_split(df)
    shuffled_df = df.repartition(5).sortWithinPartitions(F.rand(1))
    assert values(splits.with_split(shuffled_df)) == values(split_df)
    assert values(splits.with_split(df, seed=43)) != values(split_df)
    is_test = (F.col("split") == "test").cast("int")
    deciles_df = split_df.groupBy(F.floor(F.col("sample_id") / 2_000)).agg(
        F.avg(is_test)
    )
    assert all(
        fraction == pytest.approx(0.3, abs=0.04) for _, fraction in deciles_df.collect()
    )


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.with_split(labelled(spark, 1, 1), 30)
    with pytest.raises(ValueError, match="two folds"):
        splits.fold_of_rank(1)


def test_shuffled_folds_differ_by_at_most_one_row_per_label(spark):
    folds_df = splits.with_folds(labelled(spark, 10_003, 7), 10, [splits.ticket(1)])
    sizes = Counter(
        (label, n)
        for label, _, n in folds_df.groupBy("label", "fold").count().collect()
    )
    assert sizes == {(0, 1_000): 7, (0, 1_001): 3, (1, 1): 7}


def test_sampling_is_without_replacement_and_uniform_across_seeds(spark):
    df = labelled(spark, 3, 0)
    assert values(splits.sample_rows(df, 9), "draw") == [(1,), (2,), (3,)]
    assert values(splits.sample_rows(df.repartition(2), 2)) == values(
        splits.sample_rows(df, 2)
    )
    drawn_ids = df.agg(
        *(F.min_by("sample_id", splits.ticket(seed)) for seed in range(90))
    ).first()
    assert all(18 <= drawn_ids.count(sample_id) <= 42 for sample_id in range(3))
