"""Tests for how each operator handles duplicate rows and null IDs."""

import pytest

from siltwind.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    multi_index,
    packing,
    secret_scan,
    sharding,
    token_counts,
)
from tests.llm.support import documents
from tests.support import values


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, ["one two", "one two", "one two", "no id"], doc_id=[1, 1, 2, None]
    )


def test_counting_and_encoding_keep_duplicates_and_drop_null_ids(
    docs, tokenizer_path, ranks_path
):
    counts_df = token_counts.count_tokens(docs, tokenizer_path, broadcast_bytes=0)
    assert values(counts_df) == [(1, 7, 2), (1, 7, 2), (2, 7, 2)]
    assert values(byte_bpe.round_trip(docs, ranks_path), "doc_id") == [(1,), (1,), (2,)]


def test_language_identification_and_redaction_keep_null_ids(docs):
    assert (
        language_id.identify_languages(docs, language_id.fit(docs))
        .filter("score = 1")
        .count()
        == 4
    )
    redacted_df = secret_scan.redact(docs, secret_scan.fit_tagger(docs, n_examples=300))
    assert values(redacted_df) == values(docs)


def test_deduplication_keeps_one_copy_of_duplicate_row(docs):
    groups_df = exact_dedup.duplicate_groups(docs)
    assert values(groups_df) == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
    assert values(exact_dedup.without_duplicates(docs), "doc_id") == [(None,), (1,)]
    assert values(jaccard_join.similarity_classes(docs)) == [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 1),
    ]


def test_duplicate_row_is_packed_twice_and_sharded_once(docs, tokenizer_path):
    packed_df = packing.pack(packing.tokenize_and_chunk(docs, tokenizer_path, 9, 2), 9)
    assert values(packed_df, "doc_id", "sequence_id", "offset") == [
        (1, 0, 0),
        (1, 0, 3),
        (2, 0, 6),
    ]
    assert values(sharding.place(docs, ["lang"], 2), "doc_id", "shard") == [
        (1, 0),
        (2, 1),
    ]


def test_vector_search_counts_duplicate_row_once(docs):
    vectors_df = docs.selectExpr("doc_id AS vec_id", "array(1D, 0D) AS embedding")
    neighbors_df = multi_index.search(
        multi_index.build_index(vectors_df), vectors_df, k=5, n_entries=1
    )
    assert values(neighbors_df) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
