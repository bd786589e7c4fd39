"""Pre-tokenization, token counts and byte-level BPE match the reference tokenizer libraries."""

from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from siltwind.llm import byte_bpe, plans, pretokens, token_counts, tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    generate_text,
)
from tests.support import values


def encode_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return tokenizer.load(tokenizer.read_tokenizer_json(tokenizer_path))


@pytest.fixture(scope="module")
def codec(ranks_path):
    with duckdb.connect(config={"threads": 1}) as connection:
        yield byte_bpe.Codec(connection, *byte_bpe.read_vocabulary(ranks_path))


def test_pretoken_split_matches_regex_pattern():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    actual = pretokens.split(pa.array(["skipped", *texts])[1:]).cast(
        pa.list_(pa.string())
    )
    assert actual.to_pylist() == [
        regex.findall(pretokens.PATTERN, text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_pretoken_encoding_matches_full_text_encoding(library, library_ids, texts):
    words, (word_indices,) = pretokens.dictionary_encode(
        [pa.array(texts)], ["<|endoftext|>"]
    )
    token_ids = pretokens.expand_to_token_ids(
        word_indices, tokenizer.encode_pretokens(library, words)
    )
    assert token_ids.to_pylist() == list(map(library_ids, texts))


def test_rejects_tokenizer_with_unsupported_pretokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.read_tokenizer_json(tokenizer.vocabulary_file("word_bpe_49k.json"))


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1 << 24])
def test_edge_case_token_counts_match_reference(
    spark, tokenizer_path, library_ids, broadcast_bytes
):
    counts_df = token_counts.count_tokens(
        documents(spark, EDGE_CASE_TEXTS), tokenizer_path, broadcast_bytes
    )
    assert values(counts_df) == [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_corpus_token_counts_match_reference(spark, medium_data, corpus, library_ids):
    expected_counts = {
        doc_id: len(library_ids(text)) for doc_id, text in sorted(corpus.items())
    }
    counts_df = plans.count_document_tokens(spark, medium_data).drop("n_bytes")
    assert values(counts_df) == [
        (doc_id, n, n > 1024) for doc_id, n in expected_counts.items()
    ]


@settings(deadline=None, max_examples=40)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=20))
def test_recursive_query_encoding_matches_tiktoken(codec, ranked_encoding, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (result,) = codec.decode(codec.encode([batch]))
    assert result["ids"].to_pylist() == [
        encode_token_ids(ranked_encoding.encode_ordinary(t)) for t in texts
    ]
    assert result["decoded"].to_pylist() == [text.encode() for text in texts]


def test_encodes_words_at_and_above_long_word_threshold(codec, ranked_encoding):
    letters = generate_text(400, seed=1).replace(" ", "")
    lengths = (byte_bpe.LONG_WORD_BYTES, byte_bpe.LONG_WORD_BYTES + 1, 1_001)
    words = [
        (pattern * n)[:n]
        for pattern in (letters, "a", "ab", ".", "0", "東京é")
        for n in lengths
    ]
    actual = codec.encode_words(pa.array(words))
    assert actual.to_pylist() == list(map(ranked_encoding.encode_ordinary, words))


def test_edge_case_texts_round_trip(spark, ranks_path, ranked_encoding):
    encoded_df = byte_bpe.encode(documents(spark, EDGE_CASE_TEXTS), ranks_path)
    assert values(byte_bpe.decode(encoded_df, ranks_path)) == [
        (
            doc_id,
            encode_token_ids(ranked_encoding.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_invalid_token_ids_decode_to_null(spark, ranks_path, ranked_encoding):
    partial_utf8_token = ranked_encoding.encode_single_token(b"\xc3")
    encoded_ids = [
        None,
        encode_token_ids([partial_utf8_token]),
        encode_token_ids([5, 2**32 - 1]),
        b"\x05\x00",
    ]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(enumerate(encoded_ids), "doc_id long, ids binary"),
        ranks_path,
    )
    assert values(decoded_df, "doc_id", "decoded") == list(
        enumerate([b"", b"\xc3", None, None])
    )


def test_encoded_corpus_digests_match_reference(
    spark, medium_data, corpus, ranked_encoding
):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(encode_token_ids(token_ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(corpus.items())
        for token_ids in [ranked_encoding.encode_ordinary(text)]
    ]
    assert values(plans.encode_documents(spark, medium_data)) == expected


def test_empty_input_returns_no_rows(spark, tokenizer_path, ranks_path):
    assert values(token_counts.count_tokens(documents(spark, []), tokenizer_path)) == []
    assert values(byte_bpe.round_trip(documents(spark, []), ranks_path)) == []
