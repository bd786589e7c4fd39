"""A shallow decision tree with exact thresholds, used to produce human-readable rules."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from siltwind.functions.labels import predicted_label
from siltwind.operators.ordering import with_preceding_aggregates
from siltwind.schemas import BIGINT, DOUBLE, INT, MEASURES, STRING, record
from siltwind.storage.scratch import materialize
from siltwind.storage.tables import create_small_dataframe

RULES = record(
    node=INT,
    depth=INT,
    feature=STRING,
    threshold=DOUBLE,
    n_rows=BIGINT,
    n_positive=BIGINT,
    prediction=INT,
)


@dataclass
class RuleNode:
    """A tree node with its membership predicate, row counts and optional split."""

    holds: Column
    n_rows: int
    n_positive: int
    feature: str | None = None
    threshold: float | None = None


def fit_rules(df: DataFrame, max_depth: int = 3) -> dict[int, RuleNode]:
    """Fit a Gini tree, trying every midpoint between feature values, and return its nodes by id.

    The root is node 1; rows at or below node k's threshold go to 2k, the others to 2k + 1. Ties go
    to the earlier feature, then the lower threshold. Each level takes one scan of the rows. MLlib
    would try only bin edges, and would merge sibling leaves that predict the same class.
    """
    tree = {
        1: RuleNode(
            F.lit(True), *df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        )
    }
    for depth in range(max_depth):
        impure_nodes = {
            node: rule
            for node, rule in tree.items()
            if node >= 2**depth and 0 < rule.n_positive < rule.n_rows
        }
        if not impure_nodes:
            break
        for split in _best_splits(df, impure_nodes):
            rule = tree[split.node]
            rule.feature, rule.threshold = MEASURES[split.feature], split.threshold
            goes_left = F.col(rule.feature) <= rule.threshold
            tree[2 * split.node] = RuleNode(
                rule.holds & goes_left, split.n_left, split.p_left
            )
            tree[2 * split.node + 1] = RuleNode(
                rule.holds & ~goes_left,
                rule.n_rows - split.n_left,
                rule.n_positive - split.p_left,
            )
    return tree


def rules_table(spark: SparkSession, tree: dict[int, RuleNode]) -> DataFrame:
    """Return one row per node, with its majority label as ``prediction`` (0 on a tie)."""
    rows = [
        vars(rule)
        | {
            "node": node,
            "depth": node.bit_length() - 1,
            "prediction": int(2 * rule.n_positive > rule.n_rows),
        }
        for node, rule in sorted(tree.items())
    ]
    return create_small_dataframe(spark, rows, RULES)


def apply_rules(tree: dict[int, RuleNode], df: DataFrame) -> DataFrame:
    """Add each row's ``leaf``, the leaf's positive rate as ``probability``, and ``prediction``."""
    leaves = {node: rule for node, rule in tree.items() if rule.feature is None}
    probability = _node_value_for_row(
        leaves, lambda _, rule: rule.n_positive / max(rule.n_rows, 1)
    )
    return df.withColumns(
        {
            "leaf": _node_value_for_row(leaves, lambda node, _: node),
            "probability": probability,
            "prediction": predicted_label(probability),
        }
    )


def _node_value_for_row(
    rules: dict[int, RuleNode], value_fn: Callable[[int, RuleNode], float]
) -> Column:
    """Return the result of ``value_fn`` for the node whose predicate matches the row."""
    return F.coalesce(
        *(F.when(rule.holds, value_fn(node, rule)) for node, rule in rules.items())
    )


def _best_splits(df: DataFrame, rules: dict[int, RuleNode]) -> list[Row]:
    """Return the best split of each node that has a non-constant feature.

    ``n_*`` columns count rows and ``p_*`` columns count positive rows.
    """
    counts = (
        df.withColumn("node", _node_value_for_row(rules, lambda node, _: node))
        .filter(F.col("node").isNotNull())
        .select(
            "node", "label", F.posexplode(F.array(*MEASURES)).alias("feature", "value")
        )
        .groupBy("node", "feature", "value")
        .agg(F.count("*").alias("n_value"), F.sum("label").alias("p_value"))
    )
    candidates = with_preceding_aggregates(
        materialize(counts, "value-counts"),
        ["value"],
        by=["node", "feature"],
        totals={"n_left": F.col("n_value"), "p_left": F.col("p_value")},
        latest={"below": F.col("value")},
    ).filter(F.col("below").isNotNull())

    node_id_rules = {
        node: replace(rule, holds=F.col("node") == node) for node, rule in rules.items()
    }
    impurity = _impurity(
        F.col("n_left"),
        F.col("p_left"),
        _node_value_for_row(node_id_rules, lambda _, rule: rule.n_rows)
        - F.col("n_left"),
        _node_value_for_row(node_id_rules, lambda _, rule: rule.n_positive)
        - F.col("p_left"),
    )
    # The midpoint of two adjacent doubles may round to the upper one, which belongs on the right.
    midpoint = (F.col("below") + F.col("value")) / 2
    threshold = F.when(midpoint < F.col("value"), midpoint).otherwise(F.col("below"))
    split = F.struct(
        impurity, "feature", threshold.alias("threshold"), "n_left", "p_left"
    )
    best = candidates.groupBy("node").agg(F.min(split).alias("split"))
    return best.select("node", "split.*").collect()


def _impurity(*counts: Column) -> Column:
    """Build a sort key for a split's weighted Gini impurity such that equal impurities tie exactly.

    The impurity is a ratio of integers. Adding two rounded quotients could break a tie arbitrarily,
    so the key is the ratio's integer part and its fractional part, computed in one correctly
    rounded division.
    """
    n_left, p_left, n_right, p_right = (
        count.cast("decimal(19, 0)") for count in counts
    )
    numerator = (
        p_left * (n_left - p_left) * n_right + p_right * (n_right - p_right) * n_left
    )
    denominator = n_left * n_right
    fraction = (numerator % denominator).cast("double") / denominator.cast("double")
    return F.struct(F.call_function("div", numerator, denominator), fraction).alias(
        "impurity"
    )
