"""Pack tokenized documents into fixed-capacity sequences with little padding.

Only the histogram of chunk lengths is collected to the driver. The patterns fitted to it become a
small slot table, and the n-th chunk of a given length is assigned the n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.llm import batches, packing_patterns, pretokens, tokenizer
from siltwind.llm.scratch import settle
from siltwind.operators.ordering import with_preceding_aggregates
from siltwind.operators.partitioning import task_count

# Chunks may include their token ids, so sort blocks are sized by token count, not row count.
TOKENS_PER_BLOCK = 1 << 22

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and split into chunks of at most ``capacity``.

    Each row has ``doc_id``, the 0-based chunk index ``piece``, the ``start`` token offset in the
    document, the ``length``, and the ``ids`` as little-endian unsigned 32-bit integers. Only a
    document's first chunk can be partial. A null or empty text yields one chunk containing only
    ``end_id``. Duplicate rows yield duplicate chunks, and ``pack`` assigns each its own slot.
    """
    tokenizer_json = tokenizer.read_tokenizer_json(tokenizer_path)
    special_tokens = tokenizer.get_special_tokens(tokenizer_json)
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(text_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches.iter_blocks(text_batches, pretokens.BLOCK_BYTES):
            dictionary, encoded = pretokens.dictionary_encode(
                (batch["text"] for batch in block), special_tokens
            )
            token_ids = tokenizer.encode_pretokens(
                tokenizer.load(broadcast_json.value), dictionary
            )
            for batch, indices in zip(block, encoded):
                yield _chunk_tokens(
                    batch["doc_id"],
                    pretokens.expand_to_token_ids(indices, token_ids),
                    capacity,
                    end_id,
                )

    return batches.select_id_and_text(docs).mapInArrow(tokenize, CHUNK_SCHEMA)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, replacing those columns if present.

    Requires ``doc_id``, ``piece`` and ``length``; other columns are passed through. Sequence ids
    start at 0, and offsets leave no gaps. Chunks of equal length are assigned slots in id order, so
    the result does not depend on partitioning. Empty input returns no rows. Raises ``ValueError``
    if a length is null or outside 1 to ``capacity``.
    """
    if not 1 <= capacity <= packing_patterns.MAX_CAPACITY:
        raise ValueError(f"the capacity must be 1 to {packing_patterns.MAX_CAPACITY}")
    input_chunks = chunks.drop("sequence_id", "offset")
    materialized = settle(
        input_chunks.select("doc_id", "piece", "length", F.struct("*").alias("row")),
        "pieces",
    )
    histogram = np.zeros(capacity + 1, np.int64)
    length_bucket = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in materialized.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # The number of patterns, and therefore of slot rows, is a small multiple of the capacity.
    slots = chunks.sparkSession.createDataFrame(
        _slots(packing_patterns.plan(histogram))
    )
    n_tokens = int(histogram @ np.arange(capacity + 1))
    n_blocks = task_count(
        chunks.sparkSession, n_tokens, TOKENS_PER_BLOCK, TOKENS_PER_BLOCK
    )
    ranked = with_preceding_aggregates(
        materialized,
        ["doc_id", "piece"],
        ["length"],
        totals={"rank": F.lit(1)},
        n_blocks=n_blocks,
    )
    rank = F.col("rank")
    slot_index = F.col("rank") - F.col("first_rank")
    joined = ranked.join(F.broadcast(slots), "length")
    return joined.filter((slot_index >= 0) & (rank < F.col("stop_rank"))).select(
        "row.*",
        (F.col("first_sequence") + F.call_function("div", slot_index, "copies")).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot_index % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_tokens(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = batches.flatten_lists(tokens)
    sizes = np.diff(offsets).astype(np.int64) + 1
    n_full_chunks, remainders = np.divmod(sizes - 1, capacity)
    chunk_offsets = batches.sizes_to_offsets(n_full_chunks + 1)
    doc_index = batches.offsets_to_segment_ids(chunk_offsets)
    chunk_index = batches.places(chunk_offsets)
    lengths = np.where(chunk_index == 0, remainders[doc_index] + 1, capacity)
    token_offsets = batches.sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index,
            "start": token_offsets[:-1] - batches.sizes_to_offsets(sizes)[doc_index],
            "length": lengths,
            "ids": batches.to_binary_array(
                np.insert(ids, offsets[1:], end_id), token_offsets
            ),
        }
    )


def _slots(plan: Mapping[packing_patterns.Pattern, int]) -> pa.Table:
    """Map ranges of chunk ranks to sequence positions, with one row per pattern and length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(pattern).items():
            stop_rank = next_rank[length] + copies * repeats
            rows.append(
                (length, next_rank[length], stop_rank, copies, first_sequence, offset)
            )
            next_rank[length] = stop_rank
            offset += copies * length
        first_sequence += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        list(SLOT_COLUMNS),
    )
