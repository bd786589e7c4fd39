"""Table profiles, correlations, linear trends and z-scores, each computed in one aggregation."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from siltwind.functions.numbers import (
    finite_or_null,
    is_finite,
    nan_to_null,
    snap_to_zero,
)
from siltwind.operators.partitioning import task_count
from siltwind.schemas import MEASURES
from siltwind.storage.scratch import materialize

# Task size bounds for correlating small groups, measured in rows times column pairs.
MIN_TASK_PAIRS = 100_000
MAX_TASK_PAIRS = 500_000
MAX_LARGE_GROUPS = 1_000


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column: position, type, table shape, and present and missing counts."""

    def profile_column(position: int, field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        cleaned = (
            nan_to_null(value) if isinstance(field.dataType, FractionalType) else value
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "data_type"
            ),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count(cleaned).alias("n_present"),
        )

    profiles = F.array(*(profile_column(*column) for column in enumerate(df.schema)))
    return (
        df.agg(profiles.alias("columns"))
        .select(F.inline("columns"))
        .withColumn("n_missing", F.col("n_rows") - F.col("n_present"))
    )


def pair_statistics(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``correlation``, ``slope`` and ``intercept`` per group and column pair (x, y).

    Of the group's ``n_rows``, each pair uses the ``n_pairs`` rows where both columns are finite.
    The least-squares fit of y on x is null if x is constant. The Pearson correlation is null if
    either column is constant.
    """
    values = F.array(
        *(
            F.struct(
                F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
            )
            for x, y in pairs
        )
    )
    both_finite = is_finite(F.col("values.x")) & is_finite(F.col("values.y"))
    moments_df = (
        df.select(*by, F.posexplode(values).alias("pair", "values"))
        .withColumns(
            {axis: F.when(both_finite, F.col("values")[axis]) for axis in ("x", "y")}
        )
        .groupBy(*by, "pair")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("x").alias("n_pairs"),
            (F.min("x") < F.max("x")).alias("x_varies"),
            (F.min("y") < F.max("y")).alias("y_varies"),
            F.avg("x").alias("x_mean"),
            F.avg("y").alias("y_mean"),
            F.var_pop("x").alias("x_variance"),
            F.var_pop("y").alias("y_variance"),
            F.covar_pop("x", "y").alias("covariance"),
        )
    )
    slope = F.when(F.col("x_varies"), F.try_divide("covariance", "x_variance"))
    raw_corr = F.try_divide(
        "covariance", F.sqrt(F.col("x_variance") * F.col("y_variance"))
    )
    clamped = F.when(F.abs(raw_corr) > 1, F.signum(raw_corr)).otherwise(raw_corr)
    x_names, y_names = (F.lit(list(names)) for names in zip(*pairs))
    return moments_df.select(
        *by,
        F.get(x_names, "pair").alias("x"),
        F.get(y_names, "pair").alias("y"),
        "n_rows",
        "n_pairs",
        snap_to_zero(F.when(F.col("x_varies") & F.col("y_varies"), clamped)).alias(
            "correlation"
        ),
        snap_to_zero(slope).alias("slope"),
        snap_to_zero(F.col("y_mean") - slope * F.col("x_mean")).alias("intercept"),
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's full correlation matrix in long format by mirroring the upper triangle.

    With ``by``, the required columns are first materialized to a scratch table to get group sizes.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    selected_df = df.select(*dict.fromkeys([*by, *columns]))
    splits = _split_by_group_size(selected_df, by, len(pairs)) if by else [selected_df]
    triangle_df = reduce(
        DataFrame.unionByName, (pair_statistics(split, pairs, by) for split in splits)
    )
    symmetric_pairs = F.array_distinct(F.array(F.array("x", "y"), F.array("y", "x")))
    on_diagonal = F.col("x") == F.col("y")
    correlation = F.col("correlation")
    return triangle_df.withColumn("names", F.explode(symmetric_pairs)).select(
        *by,
        F.col("names")[0].alias("x"),
        F.col("names")[1].alias("y"),
        "n_pairs",
        F.when(on_diagonal, F.signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def site_trends(samples: DataFrame) -> DataFrame:
    """Compute the linear fit and correlation of ``valor`` with each measure per non-null site."""
    site_samples = samples.filter(F.col("sitio").isNotNull())
    trends = pair_statistics(
        site_samples, [(measure, "valor") for measure in MEASURES], by=["sitio"]
    )
    r2 = snap_to_zero(F.col("correlation") * F.col("correlation"))
    return trends.withColumnRenamed("x", "measure").withColumn("r2", r2).drop("y")


def column_summaries(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Collect summary statistics over the finite values of each column.

    Each summary has ``low``, ``high``, ``mean`` and ``deviation`` (population standard deviation).
    """

    def summarize_column(name: str) -> Column:
        value = finite_or_null(F.col(name)).cast("double")
        return F.struct(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.avg(value).alias("mean"),
            F.stddev_pop(value).alias("deviation"),
        ).alias(name)

    return df.agg(*map(summarize_column, columns)).first().asDict(recursive=True)


def standardize(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Replace columns with z-scores. Constant columns become 0 and non-finite values null."""

    def compute_z_score(name: str, summary: dict) -> Column:
        value = F.col(name)
        if summary["low"] == summary["high"]:
            return F.when(is_finite(value), 0.0)
        return snap_to_zero(
            (finite_or_null(value) - summary["mean"]) / summary["deviation"]
        )

    summaries = column_summaries(df, columns)
    return df.withColumns(
        {name: compute_z_score(name, summaries[name]) for name in columns}
    )


def _split_by_group_size(
    df: DataFrame, by: Sequence[str], n_pairs: int
) -> list[DataFrame]:
    """Split rows into small groups, repartitioned by key, and large groups, left unshuffled.

    Partial aggregation shuffles one row of moments per group, column pair and task. A group with
    fewer rows than that is cheaper to co-locate first, while large groups stay distributed.
    """
    df = materialize(df, "variables")
    group_hash = F.xxhash64(*by)
    spark, n_rows = df.sparkSession, df.count()
    n_tasks = max(
        2, task_count(spark, n_rows * n_pairs, MIN_TASK_PAIRS, MAX_TASK_PAIRS)
    )
    large_groups = (
        df.groupBy(group_hash.alias("group"))
        .count()
        .filter(F.col("count") > n_pairs * n_tasks)
        .orderBy(F.desc("count"), "group")
        .take(MAX_LARGE_GROUPS)
    )
    in_large_group = group_hash.isin([row.group for row in large_groups])
    return [
        df.filter(~in_large_group).repartition(n_tasks, *by),
        df.filter(in_large_group),
    ]
