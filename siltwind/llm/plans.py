"""Corpus operators with their production parameters, as functions of ``(spark, data_dir)``.

Results contain ids, counts and digests instead of text, so they are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from siltwind.llm.batches import sanitized_text
from siltwind.llm.tokenizer import vocabulary_file
from siltwind.sources.inputs import table_path
from siltwind.storage import files

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
N_NEIGHBORS = 5
QUERY_STRIDE = 50


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table without enforcing a schema; raise ``MissingInputError`` if it is missing."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"{name} table")
    return spark.read.parquet(path)


def build_checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with a CRC-32 checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, vocabulary_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def pack_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into as few training sequences as possible and return their positions."""
    chunks = build_checksummed_chunks(read_corpus_table(spark, data_dir))
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan(
        docs, secret_scan.fit_tagger(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_secrets(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 5 nearest neighbours of those whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(vectors)
    n_entries = multi_index.entries_for_recall(index, N_NEIGHBORS)
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return multi_index.search(index, queries, N_NEIGHBORS, n_entries)


def assign_hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and length.

    ``grown_shard`` is null because the Hilbert curve ranges are recomputed when a shard is added.
    """
    docs = read_corpus_table(spark, data_dir)
    strategy = "rows"
    docs = docs.withColumn("text_crc32", F.crc32(sanitized_text()))
    assignments = sharding.place(
        docs, SHARD_DIMENSIONS, N_SHARDS, strategy, keep=["text_crc32"]
    )
    constants = {"law": F.lit(strategy), "grown_shard": F.lit(None).cast("int")}
    columns = ("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    return assignments.withColumns(constants).select(*columns)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    docs = read_corpus_table(spark, data_dir)
    counts = token_counts.count_tokens(docs, vocabulary_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.filter(~is_held_out))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir)
    return byte_bpe.round_trip(docs, vocabulary_file(MULTILINGUAL_RANKS)).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return jaccard_join.similarity_classes(docs, n_words=3, threshold=0.9)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalization."""
    docs = read_corpus_table(spark, data_dir)
    texts = exact_dedup.normalize_texts(docs)
    digests = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return exact_dedup.duplicate_groups(docs).join(digests, "doc_id")
