"""Candidate generation for the Jaccard join, using a pigeonhole join on parity sketches.

Two documents can only be similar if their sketches match on one of the rarest blocks of each.
Documents that share such a block are not expanded into all pairs. Instead, the most representative
one is chosen as the leader, so any similar pair is either a leader and a follower or two followers
of the same leader.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltwind.llm.batches import to_binary_array, flatten_bytes, iter_blocks, run_starts
from siltwind.llm.groups import with_group_aggregates
from siltwind.llm.parity_sketches import GOLDEN_RATIO_64, shingle_sets, sketch_blocks
from siltwind.llm.scratch import settle
from siltwind.operators.partitioning import task_count

# Each task sorts the blocks for about this much text at a time, before and after the shuffle.
TEXT_BYTES_PER_BUCKET = 16 << 20

# Blocks are shuffled as packed binary columns, with one row per destination bucket.
BLOCK_DTYPES = {
    "doc_id": np.int64,
    "band": np.int8,
    "spare": np.int32,
    "key": np.int64,
    "shared": bool,
}


def shared_blocks(texts: DataFrame, n_words: int, threshold: Fraction) -> DataFrame:
    """Return ``doc_id``, ``band``, ``spare`` and ``key`` for blocks found in multiple documents.

    A sketch with at most ``spare`` shared blocks cannot be similar to any other and is dropped.
    This prunes most documents, including those that only share some boilerplate.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = task_count(texts.sparkSession, n_bytes, 1 << 20, TEXT_BYTES_PER_BUCKET)

    def sketch_and_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in iter_blocks(batches, TEXT_BYTES_PER_BUCKET // 2):
            blocks = [
                _compute_sketch_blocks(chunk, n_words, threshold) for chunk in chunks
            ]
            yield _pack_into_buckets(*map(np.concatenate, zip(*blocks)), n_buckets)

    packed = texts.mapInArrow(
        sketch_and_bucket,
        "bucket int, " + ", ".join(f"{c} binary" for c in BLOCK_DTYPES),
    )
    buckets = packed.repartitionById(n_buckets, "bucket").groupBy("bucket")
    shared = buckets.applyInArrow(
        _filter_shared_blocks, "doc_id long, band byte, spare int, key long"
    )
    with_counts = shared.withColumn(
        "n_shared", F.count("*").over(Window.partitionBy("doc_id", "band"))
    )
    return with_counts.filter(F.col("n_shared") > F.col("spare")).drop("n_shared")


def followers(blocks: DataFrame) -> DataFrame:
    """Return distinct (``leader``, ``doc_id``) pairs from the output of ``shared_blocks``.

    The leader is the document whose blocks have the highest total document frequency. Among edited
    copies this is the original, which most of the others are similar to.
    """
    with_counts = with_group_aggregates(
        blocks, ["key"], "doc_id", holders=(F.sum, F.lit(1))
    )
    sketch_window = Window.partitionBy("doc_id", "band")
    ranked = with_counts.withColumns(
        {
            "commonness": F.row_number().over(
                sketch_window.orderBy(F.desc("holders"), "key")
            ),
            "typicality": F.sum("holders").over(sketch_window),
        }
    )
    rarest = ranked.filter(
        (F.col("commonness") > F.col("spare")) & (F.col("holders") > 1)
    )
    rarest = settle(rarest.select("key", "doc_id", "typicality"), "rarest-blocks")

    sort_key = F.struct((-F.col("typicality")).alias("oddness"), "doc_id")
    with_leader = with_group_aggregates(
        rarest, ["key"], "doc_id", best=(F.min, sort_key)
    )
    pairs = with_leader.select(F.col("best.doc_id").alias("leader"), "doc_id")
    return pairs.filter(F.col("leader") != F.col("doc_id")).distinct()


def _compute_sketch_blocks(
    batch: pa.RecordBatch, n_words: int, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    blocks = sketch_blocks(*shingle_sets(batch["text"], n_words), threshold)
    return (
        batch["doc_id"].to_numpy()[blocks.owner],
        blocks.band,
        blocks.spare,
        blocks.key,
    )


def _pack_into_buckets(
    doc_id: np.ndarray,
    band: np.ndarray,
    spare: np.ndarray,
    key: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Hash-partition blocks by key and pack them into one row per bucket.

    A key that repeats within this batch is flagged as shared. One of its blocks takes the flag to
    the key's bucket, and the rest are salted by ``doc_id`` so that a hot key does not cause skew.
    """
    is_shared, is_repeat = _duplicate_masks(key)
    partition_hash = np.where(
        is_repeat, (key + doc_id.view(np.uint64)) * GOLDEN_RATIO_64, key
    )
    bucket = ((partition_hash >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(run_starts(bucket[order]))
    offsets = np.append(bucket_starts, len(order))
    columns = [
        to_binary_array(column[order], offsets)
        for column in (doc_id, band, spare, key, is_shared)
    ]
    return pa.record_batch(
        [bucket[order[bucket_starts]].astype(np.int32), *columns],
        ["bucket", *BLOCK_DTYPES],
    )


def _filter_shared_blocks(bucket: pa.Table) -> pa.Table:
    blocks = {
        name: flatten_bytes(bucket[name].combine_chunks())[0].view(dtype)
        for name, dtype in BLOCK_DTYPES.items()
    }
    is_shared = blocks.pop("shared") | _duplicate_masks(blocks["key"])[0]
    return pa.table({name: column[is_shared] for name, column in blocks.items()})


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    repeat_idx = np.flatnonzero(~run_starts(keys[order]))
    is_shared, is_repeat = np.zeros((2, len(keys)), bool)
    is_repeat[order[repeat_idx]] = is_shared[order[repeat_idx]] = is_shared[
        order[repeat_idx - 1]
    ] = True
    return is_shared, is_repeat
