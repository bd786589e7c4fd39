"""Helpers for passing text to tasks in size-bounded Arrow batches and viewing it with NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.operators.partitioning import spread

# NumPy kernels use a few dozen bytes of memory per byte of text, so cap the size of their input.
MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1 << 12

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def repartition_for_arrow(df: DataFrame) -> DataFrame:
    """Repartition across all cores and limit Arrow batches to a few megabytes.

    Spark's default batch size assumes narrow rows, and both the JVM and the Python worker hold a
    copy of each batch. This lowers the session-wide limit unless it has been set explicitly.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spread(df)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, drop null IDs, and repartition for Arrow."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return repartition_for_arrow(
        valid_docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits.

    Texts are never split; an oversized text gets its own slice.
    """
    return slice_by_size(
        pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES, MAX_SLICE_ROWS
    )


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``.

    An oversized item gets its own slice.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop_by_size = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        stop = min(max(stop_by_size, start + 1), start + (max_items or len(sizes)))
        yield slice(start, stop)
        start = stop


def iter_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Slice batches by ``text`` size and group the slices into blocks of about ``n_bytes``."""
    block, block_bytes = [], 0
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            block.append(batch[row_slice])
            block_bytes += block[-1].nbytes
            if block_bytes >= n_bytes:
                yield block
                block, block_bytes = [], 0
    if block:
        yield block


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a list array."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array holding the raw bytes of each segment of ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its segment."""
    segment_starts = np.repeat(offsets[:-1].astype(np.int32), np.diff(offsets))
    return np.arange(offsets[-1], dtype=np.int32) - segment_starts


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start
