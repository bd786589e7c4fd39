"""Tests of exact and near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltwind.llm import exact_dedup, jaccard_join, parity_sketches, plans, plans_sql
from siltwind.llm.components import find_connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    generate_text,
)
from tests.support import assert_tables_equal, values


def shingles(text, n_words):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_duplicate_pairs(texts, n_words, threshold):
    shingle_sets = enumerate(shingles(text, n_words) for text in texts)
    return {
        (high_id, low_id)
        for (low_id, left), (high_id, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    }


def brute_force_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates():
    """Generate clusters with varying edit counts, a chain of edits, and shared-boilerplate texts."""
    rng, texts = random.Random(3), []

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(2)] = [f"edit{rng.randrange(9)}"]
        return " ".join(words)

    for seed, n_words in enumerate((4, 12, 33, 66, 130)):
        texts += [
            apply_random_edits(generate_text(n_words, seed + 1), rng.randrange(5))
            for _ in range(25)
        ]
    for _ in range(20):
        texts.append(apply_random_edits(texts[-1], 2))
    texts += [f"{generate_text(60, 9)} {generate_text(n, 100 + n)}" for n in range(25)]
    rng.shuffle(texts)
    return EDGE_CASE_TEXTS + texts


@pytest.mark.parametrize(
    ("normalize", "first_width", "growth"), [(True, 64, 64), (False, 1, 32)]
)
def test_radix_grouping_finds_exact_duplicates(spark, normalize, first_width, growth):
    digit_boundary_texts = [
        "x" * n + suffix
        for n in (1, 33, 63, 64, 4_160)
        for suffix in ("", "", "\0", "é", "è")
    ]
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\n words",
        *digit_boundary_texts,
        long_text,
        long_text + "!",
        long_text.replace(" ", "\t"),
    ]
    keys = [
        re.sub(r"[ \t-\r]+", " ", text or "") if normalize else text or ""
        for text in texts
    ]
    groups_df = exact_dedup.duplicate_groups(
        documents(spark, texts), normalize, first_width, growth
    )
    assert values(groups_df) == [
        (doc_id, keys.index(key), keys.count(key), keys.index(key) == doc_id)
        for doc_id, key in enumerate(keys)
    ]


def test_deduplication_keeps_first_document_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ["a b", "a\nb", "A B", None, "", "c"] * 50)
    for deduplicate, expected_filter in (
        (exact_dedup.without_duplicates, "doc_id IN (0, 2, 3, 5)"),
        (
            jaccard_join.without_near_duplicates,
            "doc_id IN (0, 5) OR doc_id % 6 IN (3, 4)",
        ),
    ):
        assert_tables_equal(deduplicate(docs_df), docs_df.filter(expected_filter))


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=2, max_size=4), st.integers(1, 4))
def test_hashed_shingle_sets_match_reference(texts, n_words):
    texts = [*texts, " ".join(texts).upper(), "\n".join(texts)]
    hashes, offsets = parity_sketches.shingle_sets(pa.array(texts), n_words)
    hash_sets = np.split(hashes, offsets[1:-1])
    sketches = parity_sketches.dense_sketches(hash_sets)
    for i, j in combinations(range(len(texts)), 2):
        n_differences = len(shingles(texts[i], n_words) ^ shingles(texts[j], n_words))
        assert len(hash_sets[i]) == len(shingles(texts[i], n_words))
        assert len(np.setxor1d(hash_sets[i], hash_sets[j])) == n_differences
        assert (
            parity_sketches.hamming_distances(sketches[i], sketches)[j] <= n_differences
        )


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (3, 6, 8, 9, 10)]
)
def test_prefix_filter_keeps_pairs_at_similarity_threshold(threshold):
    for size in range(1, 300):
        words = [f"{size}.{i}" for i in range(int(size / threshold))]
        shingle_sets = parity_sketches.shingle_sets(
            pa.array([" ".join(words), " ".join(words[:size])]), 1
        )
        blocks = parity_sketches.sketch_blocks(*shingle_sets, threshold)
        prefixes = [set(), set()]
        for doc_index, band, suffix_length in set(
            zip(blocks.owner, blocks.band, blocks.spare)
        ):
            keys = blocks.key[(blocks.owner == doc_index) & (blocks.band == band)]
            keys_by_frequency = keys[
                np.lexsort((keys, np.isin(keys, blocks.key[blocks.owner != doc_index])))
            ]
            prefixes[doc_index] |= set(keys_by_frequency[: len(keys) - suffix_length])
        assert prefixes[0] & prefixes[1]


def test_similarity_classes_match_brute_force_components(spark):
    texts = generate_near_duplicates()
    labels = brute_force_components(
        len(texts), brute_force_duplicate_pairs(texts, 5, Fraction("0.8"))
    )
    shingle_counts = [len(shingles(text, 5)) for text in texts]
    clusters_df = jaccard_join.similarity_classes(documents(spark, texts))
    assert values(clusters_df) == list(zip(range(len(texts)), shingle_counts, labels))


def test_finds_all_duplicate_pairs_with_small_tiles(spark):
    texts = generate_near_duplicates()
    docs_df = documents(spark, texts)
    edges = brute_force_duplicate_pairs(texts, 3, Fraction("0.85"))
    labels = brute_force_components(len(texts), edges)
    duplicates_df = jaccard_join.find_duplicate_members(
        docs_df, 3, 0.85, tile_shingles=300
    )
    assert values(duplicates_df) == [
        (doc_id, label) for doc_id, label in enumerate(labels) if doc_id != label
    ]

    shingle_sets = [shingles(text, 3) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    pairs_df = jaccard_join.similar_pairs(docs_df, 3, 0.85, tile_shingles=300)
    assert values(pairs_df) == sorted(
        (high_id, low_id, canonical_ids[high_id] == low_id)
        for high_id, low_id in edges
        if canonical_ids[low_id] == low_id
        and canonical_ids[high_id] in (high_id, low_id)
    )
    assert dict(values(jaccard_join.count_links(pairs_df))) == Counter(chain(*edges))


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((299, node) for node in nodes[100:]),
        (5, 5),
    ] * 2
    components_df = find_connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    labels = enumerate(brute_force_components(300, edges))
    assert values(components_df) == [
        (node, label) for node, label in labels if node != label
    ]


def test_empty_input_returns_no_groups(spark):
    assert values(exact_dedup.duplicate_groups(documents(spark, []))) == []
    assert values(jaccard_join.similarity_classes(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.exact_duplicates, plans_sql.EXACT_DUPLICATES_SQL),
        (plans.near_duplicate_classes, plans_sql.NEAR_DUPLICATE_CLUSTERS_SQL),
    ],
    ids=["exact", "near"],
)
def test_plans_match_sql(spark, medium_data, plan, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
        assert_tables_equal(plan(spark, medium_data), pa.table(conn.sql(sql).arrow()))
