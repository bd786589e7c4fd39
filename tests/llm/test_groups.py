"""Tests for shared helpers: skew handling, Bloom filter joins, sampling and scratch cleanup."""

from pathlib import Path

from pyspark.sql import functions as F

from siltwind.llm import membership
from siltwind.llm.groups import bounded_sample, with_group_aggregates
from siltwind.llm.scratch import SHUFFLE_CLEANUP, settle, materialize_result
from tests.support import values


def test_skewed_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9_000).withColumn("key", F.expr("IF(id % 3 = 0, -1, id)"))
    totals_df = with_group_aggregates(
        skewed_df, ["key"], "id", n=(F.sum, F.lit(1)), first=(F.min, "id")
    )
    partition_counts = values(
        totals_df.filter("key = -1")
        .groupBy(F.spark_partition_id(), "n", "first")
        .count()
    )
    assert {row[1:3] for row in partition_counts} == {(3_000, 0)}
    assert max(row[3] for row in partition_counts) < 9_000 / 8


def test_anti_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    docs_df = spark.range(2_000).toDF("doc_id")
    ids_df = spark.range(0, 2_000, 2)
    assert membership.bloom_semi_join(docs_df, ids_df).count() == 1_000
    monkeypatch.setattr(membership, "FILTER_WORDS", 16)
    assert 1_000 < membership.bloom_semi_join(docs_df, ids_df).count() < 2_000
    assert values(membership.anti_join(docs_df, ids_df)) == [
        (n,) for n in range(1, 2_000, 2)
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 5_000, 1, n), "id", 20, 0).collect()
        for n in (1, 5)
    )
    assert (
        len(single_partition_sample) == 20
        and single_partition_sample == multi_partition_sample
    )


def test_materialize_result_cleans_up_intermediate_data(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    result_df = materialize_result(
        spark, "trial-kept", lambda: settle(spark.range(3), "trial-passing")
    )
    (remaining_path,) = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        "siltwind/*/trial-*"
    )
    assert remaining_path.name.startswith("trial-kept") and result_df.count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_setting
