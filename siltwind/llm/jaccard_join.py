"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. A pigeonhole join on parity sketches finds candidate documents.
2. Their shingle sets are materialized, and identical sets are deduplicated to the smallest id.
3. Each follower is verified against its leader, which resolves a group of near-duplicates in one
   comparison per member.
4. Followers that are not similar to their leader are compared with its other followers, in tiles
   of bounded size: first by the Hamming distance of their sketches, then exactly.

No step caps the candidates, so no similar pair is missed. Only step 4 can be superlinear, in the
number of documents that fall just below the threshold for the same leader.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.llm import jaccard_candidates, parity_sketches
from siltwind.llm.batches import (
    to_binary_array,
    flatten_bytes,
    select_id_and_text,
    text_slices,
)
from siltwind.llm.components import find_connected_components
from siltwind.llm.groups import salted_join, with_group_aggregates
from siltwind.llm.membership import semi_join, anti_join, bloom_semi_join
from siltwind.llm.scratch import settle, materialize_result
from siltwind.operators.partitioning import repartition_and_group

TILE_SHINGLES = 1 << 18


def similarity_classes(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. A text with
    fewer than ``n_words`` words is a single shingle. A text that is null or has no words has no
    shingles and is never linked, even to its duplicates. Duplicate input rows produce duplicate
    output rows, and empty input returns no rows.
    """
    sizes = select_id_and_text(docs).select(
        "doc_id", _set_size(n_words).alias("n_shingles")
    )
    clusters = sizes.join(
        find_duplicate_members(docs, n_words, threshold), "doc_id", "left"
    )
    return clusters.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def without_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all columns."""
    return anti_join(
        docs, find_duplicate_members(docs, n_words, threshold).select("doc_id")
    )


def find_duplicate_members(
    docs: DataFrame, n_words: int, threshold: float, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for all but the smallest id in each cluster."""

    def compute_components() -> DataFrame:
        links = _find_links(docs, n_words, threshold, tile_shingles, every_link=False)
        return find_connected_components(links.drop("equal"))

    return materialize_result(
        docs.sparkSession, "similarity-classes", compute_components
    )


def similar_pairs(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return all links as ``doc_id``, the smaller ``other_id`` and whether the sets are ``equal``.

    Documents with identical shingle sets are represented by the smallest id; each of the others has
    a single row pointing to it. Unlike ``similarity_classes``, the output can grow quadratically
    with the size of a near-duplicate cluster.
    """
    return materialize_result(
        docs.sparkSession,
        "similar-pairs",
        lambda: _find_links(
            docs, n_words, threshold, tile_shingles, every_link=True
        ).distinct(),
    )


def count_links(pairs: DataFrame) -> DataFrame:
    """Return ``n_links`` per linked ``doc_id`` in ``similar_pairs``, including identical sets."""
    duplicates = pairs.filter("equal").select(
        "doc_id", F.col("other_id").alias("first")
    )
    near_pairs = pairs.filter(~F.col("equal")).select(
        F.col("doc_id").alias("first"), "other_id"
    )
    bidirectional = near_pairs.union(near_pairs.select("other_id", "first"))
    canonical_ids = (
        bidirectional.select("first").union(duplicates.select("first")).distinct()
    )
    members = duplicates.union(canonical_ids.select("first", "first"))
    sizes = members.groupBy(F.col("first").alias("other_id")).count()
    neighbour_sizes = bidirectional.union(canonical_ids.select("first", "first")).join(
        sizes, "other_id"
    )
    link_counts = neighbour_sizes.groupBy("first").agg(
        (F.sum("count") - 1).alias("n_links")
    )
    return salted_join(members, link_counts, "first", "doc_id").drop("first")


def _find_links(
    docs: DataFrame,
    n_words: int,
    min_similarity: float,
    tile_shingles: int,
    every_link: bool,
) -> DataFrame:
    """Return all links if ``every_link`` is set, otherwise enough to preserve connectivity."""
    if n_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must lie above 0 and up to 1"
        )
    texts = select_id_and_text(docs)
    threshold = Fraction(min_similarity).limit_denominator()
    blocks = settle(
        jaccard_candidates.shared_blocks(texts, n_words, threshold), "shared-blocks"
    )
    candidate_ids = settle(blocks.select("doc_id").distinct(), "suspects")
    candidates = semi_join(texts, candidate_ids)
    sets = settle(
        candidates.select("doc_id", _shingle_set(n_words).alias("shingles")), "sets"
    )

    size = (F.length("shingles") / 8).cast("long").alias("size")
    digests = sets.select(
        "doc_id", size, F.unhex(F.sha2("shingles", 256)).alias("digest")
    )
    with_canonical_id = with_group_aggregates(
        digests, ["digest"], "doc_id", other_id=(F.min, "doc_id")
    )
    with_canonical_id = settle(with_canonical_id.drop("digest"), "equal-sets")
    is_duplicate = F.col("doc_id") != F.col("other_id")
    canonical_docs = with_canonical_id.filter(~is_duplicate).select("doc_id", "size")

    followers = jaccard_candidates.followers(
        blocks.join(canonical_docs, "doc_id", "semi")
    )
    compared = settle(
        _compare_to_leaders(followers.join(canonical_docs, "doc_id"), sets, threshold),
        "followers",
    )
    is_resolved = F.lit(False) if every_link else F.col("similar")
    tiles = _tiles(compared.withColumn("settled", is_resolved), sets, tile_shingles)

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        pairs = _tile_links(tile, key[1].as_py(), key[2].as_py(), threshold, every_link)
        return pa.table(
            list(np.array(list(pairs), np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    grouped_tiles = repartition_and_group(tiles, ["leader", "row", "column"])
    links = grouped_tiles.applyInArrow(compare_tile, "one long, other long")
    links = links.union(compared.filter("similar").select("leader", "doc_id"))
    duplicates = with_canonical_id.filter(is_duplicate).select(
        "doc_id", "other_id", F.lit(True).alias("equal")
    )
    endpoints = F.greatest("one", "other"), F.least("one", "other")
    return duplicates.union(
        links.filter(F.col("one") != F.col("other")).select(*endpoints, F.lit(False))
    )


def _compare_to_leaders(
    followers: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add a ``similar`` column indicating whether each follower is similar to its leader."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                _unpack_shingle_sets(batch["shingles"]),
                _unpack_shingle_sets(batch["leading"]),
            )
            is_similar = [
                parity_sketches.are_similar(left, right, threshold)
                for left, right in pairs
            ]
            ids = batch.select(["leader", "doc_id", "size"])
            yield ids.append_column("similar", pa.array(is_similar, pa.bool_()))

    leaders = bloom_semi_join(sets, followers.select("leader")).toDF(
        "leader", "leading"
    )
    joined = salted_join(
        _with_shingle_sets(followers, sets), leaders, "leader", "doc_id"
    )
    return joined.mapInArrow(
        verify_pairs, "leader long, doc_id long, size long, similar boolean"
    )


def _tiles(followers: DataFrame, sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash each leader's followers into strips and replicate them to one tile per pair of strips.

    Unresolved followers get the lowest strip numbers. Pairs of resolved (``settled``) strips need
    no comparison and are skipped.
    """
    is_resolved = F.col("settled")
    size = F.col("size")
    with_totals = with_group_aggregates(
        followers,
        ["leader"],
        "doc_id",
        n_followers=(F.sum, F.lit(1)),
        open_load=(F.sum, F.when(is_resolved, 0).otherwise(size)),
        settled_load=(F.sum, F.when(is_resolved, size).otherwise(0)),
    ).filter((F.col("open_load") > 0) & (F.col("n_followers") > 1))
    n_unresolved, n_resolved = (
        F.ceil(F.col(c) / tile_shingles) for c in ("open_load", "settled_load")
    )
    id_hash = F.xxhash64("doc_id")
    strips = with_totals.select(
        "leader",
        "doc_id",
        "settled",
        F.when(is_resolved, n_unresolved + F.pmod(id_hash, n_resolved))
        .otherwise(F.pmod(id_hash, n_unresolved))
        .alias("strip"),
        F.when(is_resolved, n_unresolved)
        .otherwise(n_unresolved + n_resolved)
        .alias("n_crossed"),
    )
    strips = _with_shingle_sets(settle(strips, "strips"), sets)
    replicated = strips.withColumn(
        "crossed", F.explode(F.sequence(F.lit(0), F.col("n_crossed") - 1))
    )
    tile_coords = {
        "row": F.least("strip", "crossed"),
        "column": F.greatest("strip", "crossed"),
    }
    return replicated.withColumns(tile_coords).drop("n_crossed", "crossed")


def _tile_links(
    tile: pa.Table, row: int, column: int, threshold: Fraction, every_link: bool
) -> Iterator[tuple[int, int]]:
    """Yield links between two strips, skipping already connected pairs unless ``every_link``."""
    ids = tile["doc_id"].to_numpy()
    strip = tile["strip"].to_numpy()
    sets = _unpack_shingle_sets(tile["shingles"].combine_chunks())
    sizes = np.array([len(s) for s in sets])
    sketches = parity_sketches.dense_sketches(sets)
    component = np.where(tile["settled"].to_numpy(), -1, np.arange(len(ids)))
    right_indices = np.flatnonzero(strip == column)
    for left in np.flatnonzero(strip == row):
        candidates = (
            right_indices[right_indices > left] if row == column else right_indices
        )
        candidates = candidates[component[candidates] != component[left]]
        distances = parity_sketches.hamming_distances(
            sketches[left], sketches[candidates]
        )
        may_match = parity_sketches.meets_jaccard_threshold(
            distances, sizes[left] + sizes[candidates], threshold
        )
        for right in candidates[may_match]:
            is_disconnected = component[right] != component[left]
            if is_disconnected and parity_sketches.are_similar(
                sets[left], sets[right], threshold
            ):
                yield ids[left], ids[right]
                if not every_link:
                    component[component == component[right]] = component[left]


def _with_shingle_sets(df: DataFrame, sets: DataFrame) -> DataFrame:
    return df.join(bloom_semi_join(sets, df.select("doc_id")), "doc_id")


def _shingle_set(n_words: int) -> Column:
    @F.arrow_udf("binary")
    def shingle_set(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_binary_array(*sets) for sets in _shingle_sets_by_slice(texts, n_words)]
        )

    return shingle_set("text")


def _set_size(n_words: int) -> Column:
    @F.arrow_udf("long")
    def set_size(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(offsets)
                    for _, offsets in _shingle_sets_by_slice(texts, n_words)
                ]
            )
        )

    return set_size("text")


def _shingle_sets_by_slice(
    texts: pa.Array, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        parity_sketches.shingle_sets(texts[rows], n_words)
        for rows in text_slices(texts)
    )


def _unpack_shingle_sets(sets: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(sets)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)
