"""Check each pipeline stage's effect on the packed tokens. Documents and secret are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, generate_text


def decode_packed_texts(spark, docs, folder, tokenizer_path):
    docs.write.parquet(f"{folder}/documents.parquet")
    token_ids_by_doc = {}
    for chunk in sorted(corpus_pipeline.run(spark, str(folder)).collect()):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_pipeline_filters_deduplicates_and_redacts_documents(
    spark, tmp_path, tokenizer_path
):
    original = generate_text(200, 1)
    secret_template = generate_text(50, 2) + ' token = "{}" ' + generate_text(50, 3)
    clean_texts = [
        original,
        generate_text(20_000, 4),
        "Short.",
        f"{original[:400]} {generate_text(100, 5)}",
    ]
    dropped_texts = [
        None,
        "",
        "12 34",
        original,
        original.replace(" ", "\n"),
        f"{original} and more",
    ]
    docs = documents(
        spark, [*clean_texts, secret_template.format("9c1f" * 10), *dropped_texts]
    )
    expected = dict(enumerate([*clean_texts, secret_template.format("<SECRET>")]))
    assert decode_packed_texts(spark, docs, tmp_path, tokenizer_path) == expected


def test_empty_corpus_produces_no_chunks(spark, tmp_path, tokenizer_path):
    assert (
        decode_packed_texts(spark, documents(spark, []), tmp_path, tokenizer_path) == {}
    )
