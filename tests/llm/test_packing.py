"""Sequence packing preserves every token, respects capacity and needs little padding."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltwind.llm import packing, packing_patterns, plans
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import values


def count_sequences(chunks, capacity):
    """Assert that chunks are contiguous and within capacity, then return the sequence count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def test_exact_patterns_are_all_triples_summing_to_capacity():
    histogram = np.bincount([1, 2, 3, 5, 6, 7, 10, 14, 20])
    lengths = [*np.flatnonzero(histogram)[::-1], 0]
    expected = [
        list(p) for p in combinations_with_replacement(lengths, 3) if sum(p) == 20
    ]
    assert sorted(
        packing_patterns.enumerate_exact_patterns(histogram).tolist()
    ) == sorted(expected)


def test_fit_repeats_satisfies_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 100, 24))
    patterns = packing_patterns.enumerate_exact_patterns(histogram)
    repeats = packing_patterns.fit_repeats(patterns, histogram)
    matrix = np.array([np.bincount(pattern, minlength=25)[1:] for pattern in patterns])
    gradient = matrix @ (repeats @ matrix - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -0.01
        and np.abs(gradient[repeats > 0]).max() < 0.01
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=20))
def test_plan_covers_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    planned_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern, repeats in packing_patterns.plan(histogram).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        np.add.at(planned_counts, list(pattern), repeats)
    assert planned_counts.tolist() == histogram.tolist()


def test_plan_finds_optimal_packing_that_best_fit_misses():
    histogram = np.bincount(
        [51, 26, 23] * 600 + [34, 33, 33] * 300 + [46, 27, 27] * 300, None, 101
    )
    assert packing_patterns.plan(histogram).total() == 1_200
    assert packing_patterns.best_fit_decreasing(histogram).total() > 1_200


def test_edge_case_texts_round_trip_through_packed_sequences(
    spark, tokenizer_path, library_ids
):
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, EDGE_CASE_TEXTS), tokenizer_path, capacity=64, end_id=2
    )
    packed_df = packing.pack(chunks_df, capacity=64)
    rows = sorted(packed_df.collect())
    sequences = dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    count_sequences(rows, 64)
    token_ids_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == len(token_ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        token_ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        token_ids_by_doc[row.doc_id] += token_ids[
            row.offset : row.offset + row.length
        ].tolist()
    assert list(token_ids_by_doc.values()) == [
        [*library_ids(text), 2] for text in EDGE_CASE_TEXTS
    ]


def test_tie_breaking_and_extra_columns_are_independent_of_partitioning(spark):
    chunks_df = documents(spark, [""] * 40, piece=[0] * 40, length=[3, 3, 4, 10] * 10)
    packed_df = packing.pack(chunks_df, 10)
    assert values(packed_df) == values(packing.pack(chunks_df.repartition(2), 10))
    assert (
        count_sequences(
            packed_df.filter("rank = 'clash' AND row = 'clash'").collect(), 10
        )
        == 20
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer_path):
    empty_df = packing.tokenize_and_chunk(documents(spark, []), tokenizer_path, 8, 2)
    assert values(packing.pack(empty_df, 8)) == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            documents(spark, [""] * 4, piece=[0] * 4, length=[None, 0, 8, 9]), 8
        )


def test_corpus_sequence_count_is_near_lower_bound(
    spark, medium_data, corpus, library_ids
):
    token_ids_by_doc = {
        doc_id: np.array([*library_ids(text), 2], "<u4")
        for doc_id, text in corpus.items()
    }
    rows = plans.pack_document_chunks(spark, medium_data).collect()
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(row.length for row in rows) == n_tokens
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids_by_doc[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert count_sequences(rows, 1024) <= 1.005 * math.ceil(n_tokens / 1024)
