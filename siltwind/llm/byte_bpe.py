"""Byte-level BPE encoding and decoding using DuckDB queries inside each task.

Each task splits its texts into words (pre-tokens) and expands the distinct words to one row per
token and position. A recursive query joins adjacent tokens to the merge table and merges each
word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins token IDs to their
bytes and concatenates them in order. Neither step needs a shuffle, and DuckDB runs in memory on a
single thread per task.

Token IDs are stored as packed little-endian uint32, the format that trainers memory-map.
"""

from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.llm import batches, pretokens

POSITIONS_PER_QUERY = 1 << 18
LONG_WORD_BYTES = 255

# Each row holds a token, its byte range from ``pos`` to ``stop``, and its successor. A merge drops
# the left row, rewrites the right row as the merged token, and updates the preceding row's
# successor.
MERGE_LEFTMOST_SQL = """
WITH RECURSIVE tokens(word, pos, stop, token, successor, done) AS (
    SELECT word, pos, pos + 1, token, successor, false FROM letters
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(merged::BIGINT << 16 | (pos << 8) | stop) AS choice
            FROM tokens JOIN merges USING (token, successor) WHERE NOT done GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 16)::INTEGER AS merged,
                   (choice >> 8 & 255)::INTEGER AS left_pos, (choice & 255)::INTEGER AS right_pos
            FROM lowest
        )
        SELECT word, if(pos = right_pos, left_pos, pos), stop, if(pos = right_pos, merged, token),
               if(stop = left_pos, merged, successor), merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT done AND pos IS DISTINCT FROM left_pos
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY word, pos
"""

# Merging one pair per iteration is O(n^2) for an n-byte word. A trained vocabulary ranks each token
# after its parts, so all occurrences of the lowest-rank pair would be merged consecutively from
# left to right. This query merges them in one iteration, taking every other pair in a run of
# overlapping pairs.
MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE tokens(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, pos, token, lead(token) OVER in_word AS successor,
                   row_number() OVER in_word AS place
            FROM tokens WHERE NOT done WINDOW in_word AS (PARTITION BY word ORDER BY pos)
        ), ranked AS (
            SELECT *, min(merged) OVER (PARTITION BY word) AS lowest
            FROM pairs LEFT JOIN merges USING (token, successor)
        ), runs AS (
            SELECT *, place - max(if(merged = lowest, 0, place)) OVER in_word AS place_in_run
            FROM ranked WINDOW in_word AS (PARTITION BY word ORDER BY pos)
        )
        SELECT word, pos, if(place_in_run % 2 = 1, merged, token), lowest IS NULL FROM runs
        QUALIFY lag(place_in_run, 1, 0) OVER (PARTITION BY word ORDER BY pos) % 2 = 0
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY word, pos
"""

DECODE_SQL = """
SELECT doc, count(*) AS n_known, unhex(string_agg(hex, '' ORDER BY pos)) AS decoded
FROM ids JOIN pieces USING (token) GROUP BY doc
"""


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``ids`` using a file of base64 tokens and their ranks.

    Token IDs match tiktoken's for ``pretokens.PATTERN`` without special tokens. Null and empty
    texts produce no tokens. Each row with a non-null ``doc_id`` produces one output row, including
    duplicates.
    """
    return _map_with_codec(
        batches.select_id_and_text(docs),
        ranks_path,
        Codec.encode,
        "doc_id long, ids binary",
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode token IDs to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    The bytes may contain partial characters. Null ``ids`` decode to empty bytes. ``decoded`` is
    null if a token ID is truncated or out of vocabulary.
    """
    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    df = encoded.select(F.col("doc_id").cast("long"), ids)
    return _map_with_codec(
        df, ranks_path, Codec.decode, "doc_id long, ids binary, decoded binary"
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""

    def encode_decode(
        codec: Codec, texts: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return codec.decode(codec.encode(texts))

    schema = "doc_id long, ids binary, decoded binary"
    return _map_with_codec(
        batches.select_id_and_text(docs), ranks_path, encode_decode, schema
    )


def read_vocabulary(ranks_path: str) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return the token-to-bytes table, all possible pair merges, and the byte-to-token lookup."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().strip().splitlines())
    ranks = {b64decode(piece): int(rank) for piece, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_path} lacks a token for some byte")
    merges = [
        (ranks[piece[:split]], ranks[piece[split:]], rank)
        for piece, rank in ranks.items()
        for split in range(1, len(piece))
        if piece[:split] in ranks and piece[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return (
        pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex": [p.hex() for p in ranks],
            }
        ),
        pa.table(list(columns), ["token", "successor", "merged"]),
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
    )


class Codec:
    """Per-task BPE encoder and decoder, backed by a DuckDB connection that holds the vocabulary."""

    def __init__(
        self, database, pieces: pa.Table, merges: pa.Table, byte_tokens: np.ndarray
    ):
        self.database = database
        self.byte_tokens = byte_tokens
        database.from_arrow(pieces).create("pieces")
        database.from_arrow(merges).create("merges")

    def encode(self, texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode batches of ``doc_id`` and ``text`` into batches of ``doc_id`` and ``ids``."""
        for block in batches.iter_blocks(texts, pretokens.BLOCK_BYTES):
            words, word_indices = pretokens.dictionary_encode(
                batch["text"] for batch in block
            )
            word_token_ids = self.encode_words(words)
            for batch, indices in zip(block, word_indices):
                ids = batches.flatten_lists(
                    pretokens.expand_to_token_ids(indices, word_token_ids)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": batches.to_binary_array(*ids)}
                )

    def decode(self, encoded: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode each batch's ``ids`` and append the result as a ``decoded`` column."""
        for batch in encoded:
            n_bytes = pc.binary_length(batch["ids"]).to_numpy()
            for row_slice in batches.slice_by_size(n_bytes, 4 * POSITIONS_PER_QUERY):
                decoded = self._join_pieces(batch["ids"][row_slice], n_bytes[row_slice])
                yield batch[row_slice].append_column("decoded", decoded)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word."""
        lengths = pc.binary_length(words).to_numpy()
        order = np.argsort(lengths, kind="stable")
        length_buckets = np.split(order, [np.count_nonzero(lengths <= LONG_WORD_BYTES)])
        results = [pa.array([], pa.list_(pa.int32()))]
        for query, indices in zip(
            (MERGE_LEFTMOST_SQL, MERGE_ALL_OCCURRENCES_SQL), length_buckets
        ):
            for chunk in batches.slice_by_size(lengths[indices], POSITIONS_PER_QUERY):
                results.append(self._contract(words.take(indices[chunk]), query))
        return pa.concat_arrays(results).take(np.argsort(order))

    def _contract(self, words: pa.Array, query: str) -> pa.ListArray:
        data, offsets = batches.flatten_bytes(words)
        tokens = self.byte_tokens[data]
        successor = np.roll(tokens, -1)
        successor[offsets[1:] - 1] = -1
        index_cols = {
            "word": batches.offsets_to_segment_ids(offsets),
            "pos": batches.places(offsets),
        }
        self.database.register(
            "letters", pa.table(index_cols | {"token": tokens, "successor": successor})
        )
        result = self.database.execute(query).fetchnumpy()
        return batches.to_list_array(
            result["token"], batches.sizes_to_offsets(np.bincount(result["word"]))
        )

    def _join_pieces(self, ids: pa.Array, n_bytes: np.ndarray) -> pa.Array:
        data, offsets = batches.flatten_bytes(pc.if_else(n_bytes % 4 == 0, ids, b""))
        index_cols = {
            "doc": batches.offsets_to_segment_ids(offsets // 4),
            "pos": batches.places(offsets // 4),
        }
        self.database.register(
            "ids", pa.table(index_cols | {"token": data.view("<i4")})
        )
        decoded = [None if size else b"" for size in n_bytes]
        for doc_index, n_known, doc_bytes in self.database.execute(
            DECODE_SQL
        ).fetchall():
            if 4 * n_known == n_bytes[doc_index]:
                decoded[doc_index] = doc_bytes
        return pa.array(decoded, pa.binary())


def _map_with_codec(
    df: DataFrame, ranks_path: str, func: Callable, schema: str
) -> DataFrame:
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config={"threads": 1}) as database:
            yield from func(Codec(database, *vocabulary.value), record_batches)

    return df.mapInArrow(process_partition, schema)
