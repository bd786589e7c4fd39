"""Per-document token counts, computed without materializing each document's token ids.

BPE never merges across pre-tokens, so a document's count is the sum over its pre-tokens of frequency
(``uses``) times token count (``pieces``). Each distinct pre-token in the corpus is encoded once, and
its token count is joined to the per-document frequencies.

The join is split to avoid skew. The most frequent pre-tokens, up to a byte budget, are broadcast for
a map-side join. Only the remaining rare pre-tokens are shuffled, and they have no hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.llm import pretokens, tokenizer
from siltwind.llm.batches import (
    select_id_and_text,
    iter_blocks,
    flatten_lists,
    offsets_to_segment_ids,
)
from siltwind.llm.scratch import settle

BROADCAST_BYTES = 64 << 20
BYTES_PER_ENTRY = 16
TERM_SCHEMA = (
    "doc_id long, text_hash int, n_bytes long, counted long, pretoken binary, uses long"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each document.

    Counts match encoding the full text without adding special tokens; a special token already in
    the text counts as one. Null and empty texts count as 0, duplicate rows are preserved, and empty
    input returns no rows. ``broadcast_bytes`` does not affect the result.
    """
    tokenizer_json = tokenizer.read_tokenizer_json(tokenizer_path)
    special_tokens = tokenizer.get_special_tokens(tokenizer_json)
    pretoken_stats = settle(piece_counts(docs, tokenizer_path), "piece-counts")
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_pretokens(pretoken_stats, broadcast_bytes)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, pretokens.BLOCK_BYTES):
            dictionary, encoded_batches = pretokens.dictionary_encode(
                (batch["text"] for batch in block), special_tokens
            )
            matches = pc.index_in(dictionary, lookup_broadcast.value["pretoken"])
            piece_lookup = (
                lookup_broadcast.value["pieces"].take(matches).fill_null(0).to_numpy()
            )
            for batch, encoded in zip(block, encoded_batches):
                yield from _compute_partial_counts(
                    batch, encoded, dictionary, piece_lookup
                )

    partial_counts = (
        select_id_and_text(docs)
        .withColumn("text_hash", F.hash("text"))
        .mapInArrow(count_partition, TERM_SCHEMA)
    )
    # Subtotal rows get a per-document join key. It is invalid UTF-8, so it matches no pre-token.
    subtotal_key = F.concat(
        F.lit(b"\xff"), F.col("doc_id").cast("string").cast("binary")
    )
    keyed = partial_counts.withColumn("pretoken", F.coalesce("pretoken", subtotal_key))
    token_count = F.coalesce(F.col("uses") * F.col("pieces"), "counted")
    totals = (
        keyed.join(pretoken_stats.drop("uses"), "pretoken", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.call_function("div", F.sum(token_count), F.count("counted")).alias(
                "n_tokens"
            ),
            F.count("counted").alias("n_rows"),
        )
    )
    with_duplicates = totals.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return with_duplicates.select("doc_id", "n_bytes", "n_tokens")


def piece_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct binary ``pretoken`` with its frequency (``uses``) and token count (``pieces``)."""
    tokenizer_json = tokenizer.read_tokenizer_json(tokenizer_path)
    special_tokens = tokenizer.get_special_tokens(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, pretokens.BLOCK_BYTES):
            dictionary, encoded_batches = pretokens.dictionary_encode(
                (batch["text"] for batch in block), special_tokens
            )
            frequencies = sum(
                np.bincount(batch.values, minlength=len(dictionary))
                for batch in encoded_batches
            )
            yield pa.record_batch({"pretoken": dictionary, "uses": frequencies})

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hf_tokenizer = tokenizer.load(tokenizer_broadcast.value)
        for batch in batches:
            n_pieces = tokenizer.encode_pretokens(
                hf_tokenizer, batch["pretoken"]
            ).value_lengths()
            yield batch.append_column("pieces", n_pieces)

    partial_counts = select_id_and_text(docs).mapInArrow(
        count_frequencies, "pretoken binary, uses long"
    )
    frequencies = partial_counts.groupBy("pretoken").agg(F.sum("uses").alias("uses"))
    return frequencies.mapInArrow(
        count_pieces, "pretoken binary, uses long, pieces int"
    )


def _most_frequent_pretokens(pretoken_stats: DataFrame, max_bytes: int) -> pa.Table:
    """Select the pre-tokens whose entry size is at most their relative frequency times ``max_bytes``.

    Relative frequencies sum to one, so the result fits in ``max_bytes``. The selection depends on
    the frequency distribution, not on the corpus size.
    """
    entry_budget = (
        F.col("uses") / (pretoken_stats.agg(F.sum("uses")).first()[0] or 1) * max_bytes
    )
    frequent = pretoken_stats.filter(
        entry_budget >= F.length("pretoken") + BYTES_PER_ENTRY
    )
    return frequent.select("pretoken", "pieces").toArrow()


def _compute_partial_counts(
    docs: pa.RecordBatch,
    encoded: pa.ListArray,
    dictionary: pa.Array,
    piece_lookup: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield per-document token subtotals for broadcast pre-tokens, then frequencies of the rest."""
    codes, offsets = flatten_lists(encoded)
    pairs, frequencies = np.unique(
        offsets_to_segment_ids(offsets).astype(np.int64) << 32 | codes,
        return_counts=True,
    )
    row, code = pairs >> 32, pairs & 0xFFFFFFFF
    n_pieces = piece_lookup[code]
    keys = docs.select(["doc_id", "text_hash"])
    names = [*keys.column_names, "n_bytes", "counted", "pretoken", "uses"]

    subtotals = np.bincount(row, frequencies * n_pieces, len(docs)).astype(np.int64)
    n_bytes = pc.binary_length(docs["text"]).cast(pa.int64())
    null_columns = pa.nulls(len(docs), pa.binary()), pa.nulls(len(docs), pa.int64())
    yield pa.record_batch([*keys.columns, n_bytes, subtotals, *null_columns], names)

    rare_idx = np.flatnonzero(n_pieces == 0)
    null_columns = [pa.nulls(len(rare_idx), pa.int64())] * 2
    rare_columns = [
        *keys.take(row[rare_idx]).columns,
        *null_columns,
        dictionary.take(code[rare_idx]),
        frequencies[rare_idx],
    ]
    yield pa.record_batch(rare_columns, names)
