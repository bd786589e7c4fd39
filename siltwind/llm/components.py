"""Connected components of a graph of documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.llm.groups import with_group_aggregates
from siltwind.llm.scratch import settle


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each document connected to a smaller id.

    ``pairs`` has two id columns. Large-star and small-star steps (Kiveris et al., "Connected
    components in MapReduce and beyond", 2014) alternate until each component is a star around its
    smallest id. The edge count never increases, and long paths shrink geometrically.
    """
    edges = settle(_canonical_edges(pairs, *pairs.columns), "edges")
    step, next_step = _small_star, _large_star
    while not _is_star_forest(edges):
        edges = settle(step(edges), "edges")
        step, next_step = next_step, step
    return edges.toDF("doc_id", "component_id")


def _canonical_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented = pairs.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return oriented.filter(F.col("high") != F.col("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_hub = with_group_aggregates(edges, ["high"], "low", hub=(F.min, "low"))
    spoke = F.when(F.col("low") == F.col("hub"), F.col("high")).otherwise(F.col("low"))
    return _canonical_edges(with_hub.withColumn("spoke", spoke), "spoke", "hub")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and all its neighbours."""
    bidirectional = edges.union(edges.select("low", "high")).toDF("node", "spoke")
    with_hub = with_group_aggregates(
        bidirectional, ["node"], "spoke", hub=(F.min, F.least("node", "spoke"))
    )
    return _canonical_edges(
        with_hub.filter(F.col("spoke") > F.col("node")), "spoke", "hub"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
