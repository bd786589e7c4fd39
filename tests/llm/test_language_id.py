"""Tests of language identification against a naive Bayes reference and held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest

from siltwind.llm import language_id, plans
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_tables_equal, values

# Synthetic sentences.
TRAINING_EXAMPLES = [
    ("en", "the wind blows over the hill"),
    ("en", "there is dust in the air"),
    ("de", "der Wind weht über den Hügel"),
    ("el", "ο άνεμος φυσάει"),
    (None, "no label here"),
    ("fr", None),
]


@pytest.fixture(scope="module")
def model(spark):
    languages, texts = zip(*TRAINING_EXAMPLES)
    return language_id.fit(documents(spark, texts, lang=languages))


def count_ngrams(text):
    padded = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + "   "
    starts = [i for i in range(len(padded)) if padded[i : i + 2].strip()]
    return Counter(padded[i : i + n] for i in starts for n in (1, 2, 3))


def test_scores_match_naive_bayes_posteriors(spark, model):
    examples = [(lang, text) for lang, text in TRAINING_EXAMPLES if lang and text]
    counts_by_lang = {
        lang: sum(
            (count_ngrams(t) for label, t in examples if label == lang), Counter()
        )
        for lang, _ in examples
    }
    vocabulary = set().union(*counts_by_lang.values())
    texts = ["Wind", "THE", "den, 12", "φυ", "e"]
    expected = []
    for text in texts:
        joint_scores = {
            lang: [label for label, _ in examples].count(lang)
            * math.prod(
                ((counts[ngram] + 0.5) / (counts.total() + 0.5 * len(vocabulary))) ** n
                for ngram, n in count_ngrams(text).items()
                if ngram in vocabulary
            )
            for lang, counts in counts_by_lang.items()
        }
        best_lang = max(joint_scores, key=joint_scores.get)
        expected.append(
            (
                best_lang,
                pytest.approx(
                    joint_scores[best_lang] / sum(joint_scores.values()), rel=1e-3
                ),
            )
        )
    predictions = values(
        language_id.identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in predictions] == expected


def test_batched_scores_match_individual_scores(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    individual_scores = [
        language_id.log_likelihoods([text], model.log_probabilities) for text in texts
    ]
    batched_scores = language_id.log_likelihoods(texts, model.log_probabilities)
    assert batched_scores == pytest.approx(np.concatenate(individual_scores))


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    texts = [*EDGE_CASE_TEXTS, "1 " * 200_000 + "über den Hügel"]
    docs_df = documents(spark, texts)
    predictions = values(
        language_id.identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    ids_with_letters = [
        doc_id for doc_id, text in enumerate(texts) if any(map(str.isalpha, text or ""))
    ]
    assert [
        doc_id
        for doc_id, lang, score in predictions
        if lang != "und" and 0 < score <= 1
    ] == ids_with_letters
    assert {row[1:] for row in predictions if row[0] not in ids_with_letters} == {
        ("und", 0)
    }
    assert predictions[-1][1] == "de"
    filtered_df = language_id.filter_known_languages(
        docs_df, model, min_score=0, min_familiarity=0
    )
    assert_tables_equal(
        filtered_df, docs_df.where(docs_df.doc_id.isin(ids_with_letters))
    )


def test_rejects_unseen_script_despite_high_posterior(spark, model):
    texts = ["the dust blows over there", "ветер дует над холмом и поднимает пыль: the"]
    docs_df = documents(spark, texts)
    english_ngrams = count_ngrams(TRAINING_EXAMPLES[0][1]) + count_ngrams(
        TRAINING_EXAMPLES[1][1]
    )
    coverage_ratios = [
        sum(n for ngram, n in count_ngrams(text).items() if ngram in english_ngrams)
        / count_ngrams(text).total()
        for text in texts
    ]
    high_confidence_df = language_id.identify_languages(docs_df, model).where(
        "score > 0.9"
    )
    assert values(high_confidence_df, "doc_id", "lang_pred", "familiarity") == [
        (doc_id, "en", pytest.approx(ratio))
        for doc_id, ratio in enumerate(coverage_ratios)
    ]
    assert values(language_id.filter_known_languages(docs_df, model), "doc_id") == [
        (0,)
    ]


def test_ties_break_alphabetically_and_can_be_rejected_by_min_score(spark):
    docs_df = documents(spark, ["same", "same"], lang=["b", "a"])
    model = language_id.fit(docs_df)
    assert (
        values(language_id.identify_languages(docs_df, model), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
    assert language_id.filter_known_languages(docs_df, model, min_score=0.6).isEmpty()


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language_id.fit(documents(spark, []))
    docs_df = documents(spark, ["words", "123"])
    assert (
        values(
            language_id.identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert values(language_id.filter_known_languages(docs_df, empty_model), "text") == [
        ("words",)
    ]
    assert values(language_id.identify_languages(documents(spark, []), model)) == []


def test_accuracy_on_held_out_documents(spark, medium_data):
    predictions_df = plans.predict_document_languages(spark, medium_data)
    results_pdf = predictions_df.join(
        plans.read_corpus_table(spark, medium_data), "doc_id"
    ).toPandas()
    assert 0.2 < results_pdf.held_out.mean() < 0.3
    assert (results_pdf.lang == results_pdf.lang_pred)[
        results_pdf.held_out
    ].mean() >= 0.99
