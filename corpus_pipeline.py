"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last returns documents with the same columns as its input.

The first stage drops null and empty texts, and the second drops duplicate rows. Documents without
an id pass the filters but cannot be packed. An empty corpus produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    plans,
    secret_scan,
)
from siltwind.llm.scratch import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, a script unseen in training, or no likely language."""
    return language_id.filter_known_languages(docs, language_id.fit(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the first."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by shingle Jaccard similarity >= 0.8."""
    return jaccard_join.without_near_duplicates(docs, n_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents, and recompute ``n_chars``."""
    redacted = secret_scan.redact(docs, secret_scan.fit_tagger(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign token ids and a position to each chunk, for ``packing.assemble_sequences``."""
    return packing.pack(plans.build_checksummed_chunks(docs), plans.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = plans.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
