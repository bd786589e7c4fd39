"""Exact nearest-neighbour search as a spatial join, without comparing all pairs.

Candidates are deduplicated and partitioned into regions of feature space. A query is first matched
in its own region. It then probes only those other regions whose candidates' bounding box is no
farther away than that match. Neither side is broadcast.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from siltwind.functions.json_text import array_literal
from siltwind.ml.regions import BoundingBoxes, Regions, nearest_points
from siltwind.ml.splits import train_rows
from siltwind.operators.partitioning import join_lookup
from siltwind.operators.versions import first_per_key
from siltwind.schemas import BIGINT, DOUBLE, INT, MEASURES, record
from siltwind.storage.scratch import materialize

# Approximate maximum number of rows per side (candidates or queries) in one cogroup.
GROUP_ROWS = 200_000
MIN_REGION_POINTS = 500
MAX_REGIONS = 16_384
SAMPLE_POINTS_PER_REGION = 64

MATCH_FIELDS = {"squared": DOUBLE, "neighbor_id": BIGINT, "prediction": INT}


def nearest_neighbor(
    queries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str] = (),
    slack: float = 1.0,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Replace each query's five measures with ``neighbor_id``, ``distance`` and ``prediction``.

    Distance is Euclidean on the unscaled measures, ties go to the smallest ``sample_id``, and the
    prediction is that candidate's ``label``. All three are null if there is no candidate.

    Args:
        queries: finite measures, and other columns that together identify the row.
        candidates: finite measures, ``sample_id`` and ``label``.
        by: join keys on which a candidate must equal the query.
        slack: approximation factor. Above 1, fewer regions are probed, and every distance is at
            most ``slack`` times the true nearest distance.
    """
    points = materialize(_distinct_points(candidates, by), "candidates")
    regions = _build_regions(points, group_rows)
    points = _with_region(points, regions)
    extents = _region_extents(points)
    lows = _to_feature_matrix(extents, "low_")
    highs = _to_feature_matrix(extents, "high_")
    boxes = BoundingBoxes(regions, extents["region"].to_numpy(), lows, highs)
    point_salt_counts = _salt_counts_per_region(extents, regions, group_rows)

    def match_queries(df: DataFrame) -> DataFrame:
        query_salt_counts = _salt_counts_per_region(
            df.groupBy("region").count().toArrow(), regions, group_rows
        )
        return _match_in_regions(
            df, query_salt_counts, points, point_salt_counts, by, slack
        )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sq_radius = batch["squared"].to_numpy() / slack**2
            row_idx, region = boxes.others_within(_to_feature_matrix(batch), sq_radius)
            col_idx = batch.schema.get_field_index("region")
            yield batch.take(row_idx).set_column(
                col_idx, "region", pa.array(region, pa.int32())
            )

    unmatched = _with_region(queries, regions).withColumn("squared", F.lit(math.inf))
    local_matches = materialize(match_queries(unmatched), "first-matches")
    probes = materialize(
        local_matches.mapInArrow(generate_probes, local_matches.schema), "visits"
    )
    keys = [name for name in queries.columns if name not in MEASURES]
    matches = local_matches.unionByName(match_queries(probes)).select(
        *keys, *MATCH_FIELDS
    )
    distance = F.when(F.col("neighbor_id").isNotNull(), F.sqrt("squared"))
    return first_per_key(matches, keys, ["squared", "neighbor_id"]).select(
        *keys, "neighbor_id", distance.alias("distance"), "prediction"
    )


def nearest_train_row(df: DataFrame) -> DataFrame:
    """Find the nearest training row for every row of both splits; see ``nearest_neighbor``.

    A training row is at distance 0 from its own point, so a join on the measures resolves it. Only
    the other rows need a search.
    """
    train_df = train_rows(df)
    train_matches = join_lookup(
        train_df, _distinct_points(train_df), MEASURES, "inner"
    ).drop(*MEASURES)
    test_matches = nearest_neighbor(df.filter(F.col("split") != "train"), train_df)
    return test_matches.unionByName(train_matches.withColumn("distance", F.lit(0.0)))


def _distinct_points(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return candidates.groupBy(*by, *MEASURES).agg(
        F.min("sample_id").alias("neighbor_id"),
        F.min_by("label", "sample_id").alias("prediction"),
    )


def _build_regions(points: DataFrame, group_rows: int) -> Regions:
    """Build regions from a small sample. They balance the load without affecting exact results."""
    n_points = points.count()
    n_balanced = math.isqrt(n_points // MIN_REGION_POINTS) + 1
    n_regions = min(max(n_balanced, math.ceil(n_points / group_rows)), MAX_REGIONS)
    # Sample by hash so the splits, and therefore approximate results, are the same on any cluster.
    unit_hash = F.xxhash64("neighbor_id") / 2.0**64 + 0.5
    sample = points.filter(
        unit_hash * n_points <= n_regions * SAMPLE_POINTS_PER_REGION
    ).toArrow()
    return Regions(_to_feature_matrix(sample.sort_by("neighbor_id")), n_regions)


def _with_region(df: DataFrame, regions: Regions) -> DataFrame:
    """Add ``region`` by traversing the k-d tree, with one projection per level."""
    point = F.array(*(F.col(name).cast("double") for name in MEASURES))
    region = F.col("region")
    df = df.withColumn("region", F.lit(0))
    for level in range(regions.depth):
        nodes = slice(2**level, 2 ** (level + 1))
        axis = F.get(array_literal(regions.axis[nodes].tolist(), INT), region)
        threshold = F.get(array_literal(regions.cut[nodes].tolist(), DOUBLE), region)
        goes_right = F.when(F.get(point, axis) > threshold, 1).otherwise(0)
        df = df.withColumn("region", 2 * region + goes_right)
    return df


def _region_extents(points: DataFrame) -> pa.Table:
    """Return each region's point count and the minimum and maximum of each measure."""
    lows = (F.min(name).alias(f"low_{name}") for name in MEASURES)
    highs = (F.max(name).alias(f"high_{name}") for name in MEASURES)
    return (
        points.groupBy("region")
        .agg(F.count("*").alias("count"), *lows, *highs)
        .toArrow()
    )


def _salt_counts_per_region(
    counts: pa.Table, regions: Regions, group_rows: int
) -> np.ndarray:
    """Return the number of salts each region needs to limit groups to about ``group_rows`` rows."""
    salt_counts = np.ones(regions.count, np.int64)
    salt_counts[counts["region"].to_numpy()] = np.ceil(
        counts["count"].to_numpy() / group_rows
    )
    return salt_counts


def _match_in_regions(
    queries_df: DataFrame,
    query_salt_counts: np.ndarray,
    points_df: DataFrame,
    point_salt_counts: np.ndarray,
    by: Sequence[str],
    slack: float,
) -> DataFrame:
    """Find each query's best match among the points of its assigned region.

    Skewed regions are salted on both sides. Every query salt is paired with every point salt, so
    each group fits in a task and no candidate is missed.
    """
    query_fields = {
        field.name: field.dataType
        for field in queries_df.schema
        if field.name not in MATCH_FIELDS
    }

    def search_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("neighbor_id")
        known_sq_dist = queries["squared"].to_numpy()
        sq_dist, row_idx = nearest_points(
            _to_feature_matrix(queries),
            _to_feature_matrix(candidates),
            known_sq_dist,
            slack,
        )
        neighbors = candidates.take(pa.array(row_idx, mask=row_idx == len(candidates)))
        match_cols = dict(
            zip(
                MATCH_FIELDS,
                (sq_dist, neighbors["neighbor_id"], neighbors["prediction"]),
            )
        )
        return pa.table({name: queries[name] for name in query_fields} | match_cols)

    n_groups = query_salt_counts * point_salt_counts
    n_query_salts, n_point_salts, group_offset = (
        F.get(array_literal(by_region.tolist(), INT), F.col("region"))
        for by_region in (
            query_salt_counts,
            point_salt_counts,
            n_groups.cumsum() - n_groups,
        )
    )

    def group_by_salt(
        df: DataFrame, query_salt: Column, point_salt: Column
    ) -> GroupedData:
        return (
            df.select("*", query_salt.alias("lane"), point_salt.alias("shard"))
            .withColumn(
                "group", group_offset + F.col("lane") * n_point_salts + F.col("shard")
            )
            .repartitionById(int(n_groups.sum()), "group")
            .groupBy("group", *by)
        )

    return (
        group_by_salt(
            queries_df,
            _hash_salt(n_query_salts, query_fields),
            _explode_salts(n_point_salts),
        )
        .cogroup(
            group_by_salt(
                points_df,
                _explode_salts(n_query_salts),
                _hash_salt(n_point_salts, ["neighbor_id"]),
            )
        )
        .applyInArrow(search_group, record(**query_fields, **MATCH_FIELDS))
    )


def _hash_salt(n_salts: Column, key_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key_cols), n_salts).cast("int")


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def _to_feature_matrix(
    table: pa.Table | pa.RecordBatch, prefix: str = ""
) -> np.ndarray:
    return np.column_stack(
        [table[prefix + name].to_numpy() for name in MEASURES]
    ).astype(float)
