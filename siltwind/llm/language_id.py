"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lowercased and everything else is treated as a separator, so markup and numbers do not
affect the prediction. Fitting sums n-gram counts over all labelled documents. The fitted matrix is
broadcast, and each task multiplies it by the sparse counts of a batch of texts.

The posterior only compares the training languages with each other, so it can be near 1 for a text
in an unseen language. Each prediction therefore also reports the fraction of the text's n-grams
that are common in the predicted language.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.llm.batches import (
    repartition_for_arrow,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_starts,
    text_slices,
    sanitized_text,
)
from siltwind.schemas import DOUBLE, STRING, record

PREDICTION_SCHEMA = record(lang_pred=STRING, score=DOUBLE, familiarity=DOUBLE)
UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
WINDOW_CHARACTERS = 1 << 16

# The matrices use 512 KB per language. A column with more labels is unlikely to hold languages.
MAX_LANGUAGES = 512
MAX_BUFFERED_LANGUAGES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log priors, and log probabilities by language and bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @property
    def familiar(self) -> np.ndarray:
        """A per-language mask of the buckets that are more likely than under uniform hashing."""
        return (-np.log(N_BUCKETS) < self.log_probabilities) & (
            self.log_probabilities < 0
        )


def fit(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Train on the full text of every document with a non-null ``text`` and ``lang``.

    Duplicate rows are each counted. With no labelled text, the model has no languages. Raises
    ``ValueError`` above ``MAX_LANGUAGES`` labels, which bounds the data collected to the driver.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select("lang", sanitized_text().alias("text"))
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(doc_counts))

    partial_counts = repartition_for_arrow(labelled).mapInArrow(
        _count_ngrams, "lang string, bucket int, uses long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    language_idx = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts = np.zeros((len(languages), N_BUCKETS))
    counts[language_idx.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "uses"
    ].to_numpy()

    # Skip unseen buckets: they are uninformative, and smoothing would favour low-resource languages.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite ``lang_pred``, its posterior ``score`` and ``familiarity``.

    Familiarity is the fraction of the text's n-grams that are common in the predicted language.
    Prediction uses the full text and no other column. A text that is null or has no letters gets
    ``und`` with 0 for both metrics, as does every text if the model has no languages. Ties go to
    the first language in sort order. Returns one row per input row, including duplicates.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return repartition_for_arrow(docs).withColumns(
        {name: prediction[name] for name in PREDICTION_SCHEMA.names}
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0.25,
) -> DataFrame:
    """Return the documents, unchanged, that are in a known language and meet both thresholds.

    A third of all n-grams are unigrams, so the default ``min_familiarity`` rejects texts in an
    unseen script but not those with unusual words. A model with no languages only rejects texts
    that have no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, model)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["familiarity"] >= min_familiarity
    )
    return repartition_for_arrow(docs).filter(
        (prediction["lang_pred"] != UNDETERMINED) & is_confident
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0)).cast(
            PREDICTION_SCHEMA
        )
    # One matrix product gives the likelihoods, familiar n-gram counts and (last row) total count.
    weights = np.vstack(
        [model.log_probabilities, model.familiar, np.ones(N_BUCKETS, np.float32)]
    )
    broadcast_weights = spark.sparkContext.broadcast(weights)
    languages = np.array(model.languages, object)
    log_priors = model.log_priors

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, familiarity = np.zeros((2, len(texts)))
        for rows in text_slices(texts):
            strings = texts[rows].to_pylist()
            has_letters = np.array(
                [any(map(str.isalpha, string)) for string in strings]
            )
            sums = log_likelihoods(strings, broadcast_weights.value)[has_letters]
            likelihoods, n_familiar = np.hsplit(sums[:, :-1], 2)
            log_joint = log_priors + likelihoods
            best = log_joint.argmax(axis=1)
            labels[rows][has_letters] = languages[best]
            scores[rows][has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1)[:, None]
            ).sum(axis=1)
            familiarity[rows][has_letters] = (
                n_familiar[np.arange(len(best)), best] / sums[:, -1]
            )
        fields = [pa.array(labels, pa.string()), scores, familiarity]
        return pa.StructArray.from_arrays(fields, PREDICTION_SCHEMA.names)

    return predict_language(sanitized_text())


def log_likelihoods(texts: list[str], log_probabilities: np.ndarray) -> np.ndarray:
    """Multiply sparse n-gram counts by the model matrix to get a texts-by-languages matrix."""
    totals = np.zeros((len(texts), len(log_probabilities)))
    for rows, buckets in ngram_windows(texts):
        cells = np.sort((rows.view(np.uint32) << BUCKET_BITS | buckets).ravel())
        cell_starts = np.flatnonzero(run_starts(cells))
        cells, counts = cells[cell_starts], np.diff(
            cell_starts, append=len(cells)
        ).astype(float)
        rows = cells >> BUCKET_BITS
        buckets = (cells & (N_BUCKETS - 1)).astype(np.intp)
        row_starts = np.flatnonzero(run_starts(rows))
        for language_idx, weights in enumerate(log_probabilities):
            sums = np.add.reduceat(weights.take(buckets) * counts, row_starts)
            totals[rows[row_starts], language_idx] += sums
    return totals


def ngram_windows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and n-gram hash buckets for each start position, one window at a time.

    An n-gram starts at a letter or at the separator before one, and never spans two texts.
    """
    padding = " " * MAX_NGRAM_LENGTH
    letters = _normalize_code_points(padding + padding.join(texts) + padding)
    text_idx = offsets_to_segment_ids(
        sizes_to_offsets(
            np.array([len(text) + len(padding) for text in texts], np.int64)
        )
    )
    for start in range(0, len(text_idx), WINDOW_CHARACTERS):
        stop = min(start + WINDOW_CHARACTERS, len(text_idx))
        positions = start + np.flatnonzero(
            (letters[start:stop] | letters[start + 1 : stop + 1]) > 0
        )
        buckets = np.empty((MAX_NGRAM_LENGTH, len(positions)), np.uint32)
        hashes = HASH_MULTIPLIER
        for order in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + letters[order:].take(positions)) * HASH_MULTIPLIER
            buckets[order] = hashes >> (32 - BUCKET_BITS)
        yield text_idx.take(positions), buckets


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lowercased code points, with 0 for characters that are neither letters nor marks."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts: dict[str, np.ndarray] = {}

    def flush(language: str) -> pa.RecordBatch:
        counts = buffered_counts.pop(language)
        buckets = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(language, len(buckets))
        return pa.record_batch(
            {"lang": labels, "bucket": buckets, "uses": counts[buckets]}
        )

    for chunk in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        for language in chunk["lang"].unique().to_pylist():
            counts = buffered_counts.setdefault(language, np.zeros(N_BUCKETS, np.int64))
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language)).to_pylist()
            for _, buckets in ngram_windows(texts):
                counts += np.bincount(buckets.ravel(), minlength=N_BUCKETS)
            if len(buffered_counts) > MAX_BUFFERED_LANGUAGES:
                yield flush(language)
    yield from map(flush, list(buffered_counts))
