"""Tests for the physical plan properties needed to scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from siltwind.ml.datasets import examples
from siltwind.ml.splits import with_split
from siltwind.operators.partitioning import join_lookup, spread
from siltwind.plans import exploration, history, laboratory, readings
from siltwind.sources.inputs import read_table


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "plan",
    [
        laboratory.results_by_scope,
        history.unfilled_history,
        history.quality_report,
        readings.filled_readings,
        readings.numbered_readings,
        exploration.site_correlations,
        exploration.feature_density_curves,
    ],
)
def test_cleaning_and_statistics_run_in_parallel_in_jvm(spark, medium_data, plan):
    slow_operator_pattern = (
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition"
    )
    assert not re.findall(
        slow_operator_pattern, get_physical_plan(plan(spark, medium_data))
    )


@pytest.mark.parametrize(
    "plan", [laboratory.scan_lab_results, history.unfilled_history]
)
def test_from_json_appears_once_each_for_parse_retry_and_validation(
    spark, small_data, plan
):
    optimized_plan = (
        plan(spark, small_data)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert optimized_plan.count("from_json(") == 3


def test_train_test_split_does_not_shuffle(spark, small_data):
    split_df = with_split(examples(read_table(spark, small_data, "model_archive")))
    assert "Exchange" not in get_physical_plan(split_df)


def test_dataframe_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(1_000, numPartitions=spark.sparkContext.defaultParallelism + 1)
    assert spread(df) is df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_against_aggregate_uses_skew_join_for_hot_key(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = session.range(90_000, numPartitions=4)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = ids_df.groupBy(F.expr("id % 50000 AS key")).count()
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
