"""Word shingle sets, and parity sketches that give a lower bound on the difference of two sets.

A shingle is represented by a 64-bit hash, and a set by its sorted hashes. In a parity sketch each
shingle flips one bit. Shingles that two sets share cancel out, so the sketches' Hamming distance
is at most the size of the sets' symmetric difference.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltwind.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    places,
    run_starts,
)

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Use more blocks than the pigeonhole principle requires, so that frequent ones can be skipped.
BLOCKS_PER_DIFFERENCE = Fraction(3, 2)
SPARE_BLOCKS = 16
BITS_PER_SHINGLE = 8


class SketchBlocks(NamedTuple):
    """Sketch blocks, each with its set index, size band, and a key hashing position and content.

    ``spare`` is how many of that sketch's blocks can be skipped without missing a similar set.
    """

    owner: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    key: np.ndarray


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts and the offsets that delimit them.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``n_words``
    words yields a single shingle of all its words, and a text without words yields none.
    """
    word_hashes, offsets = _word_hashes(texts)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n_words), 0)
    windows = np.zeros(len(padded) - n_words + 1, np.uint64)
    for position in range(n_words):
        windows = windows * GOLDEN_RATIO_64 + padded[position : position + len(windows)]
    windows = _mix(windows)

    starts = offsets[:-1] + n_words * np.arange(len(texts))
    sizes = np.maximum(word_counts - n_words + 1, word_counts > 0)
    shingles = np.concatenate(
        [np.sort(windows[start : start + size]) for start, size in zip(starts, sizes)]
    )
    offsets = sizes_to_offsets(sizes)
    distinct_indices = np.flatnonzero(
        run_starts(shingles, offsets_to_segment_ids(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def sketch_blocks(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> SketchBlocks:
    """Build sketch blocks such that any two similar sets share at least one key.

    Band ``b`` covers pairs whose smaller set has up to ``2 ** b`` shingles, and a set is sketched
    in each band where it could have a match. Similar sets differ in at most ``d`` shingles and thus
    in at most ``d`` blocks; under any fixed key order, their first ``d + 1`` blocks overlap.

    These sketches have one bit per hash value, so unrelated sets never match by chance. A block is
    a range of bits, reduced to one 64-bit word by XORing the positions of its set bits.
    """
    sizes = np.diff(offsets)
    min_band = _size_band(-(-sizes * threshold.numerator // threshold.denominator))
    sketch_offsets = sizes_to_offsets(
        np.where(sizes > 0, _size_band(sizes) - min_band + 1, 0)
    )
    set_ids = offsets_to_segment_ids(sketch_offsets)
    bands = min_band[set_ids] + places(sketch_offsets)
    prefix_lengths = (
        _max_differences(np.minimum(sizes[set_ids], 1 << bands), threshold) + 1
    )
    n_blocks = (
        _floor_multiply(_max_differences(1 << bands, threshold), BLOCKS_PER_DIFFERENCE)
        + SPARE_BLOCKS
    )

    shingle_offsets = sizes_to_offsets(sizes[set_ids])
    sketch_ids = offsets_to_segment_ids(shingle_offsets)
    bits = shingles[
        np.repeat(offsets[set_ids], sizes[set_ids]) + places(shingle_offsets)
    ]
    block_ids = (bits >> 32) * np.repeat(
        n_blocks.astype(np.uint64), sizes[set_ids]
    ) >> 32
    starts = np.flatnonzero(run_starts(sketch_ids, block_ids))
    sketch_ids = sketch_ids[starts]
    block_ids = block_ids[starts]
    block_hashes = np.bitwise_xor.reduceat(bits, starts)

    # Empty blocks sort last in key order and are emitted only if there are too few non-empty ones.
    block_offsets = sizes_to_offsets(np.bincount(sketch_ids, minlength=len(set_ids)))
    n_spare = np.diff(block_offsets) - prefix_lengths
    parts = [(sketch_ids, block_ids, block_hashes)]
    for i in np.flatnonzero(n_spare < 0):
        occupied = block_ids[block_offsets[i] : block_offsets[i + 1]]
        empty = np.setdiff1d(np.arange(prefix_lengths[i], dtype=np.uint64), occupied)[
            : -n_spare[i]
        ]
        parts.append((np.full(len(empty), i), empty, np.zeros_like(empty)))
    sketch_ids, block_ids, block_hashes = map(np.concatenate, zip(*parts))

    bands = bands.astype(np.uint8)[sketch_ids]
    keys = _mix(block_hashes + (block_ids << 8 | bands) * GOLDEN_RATIO_64)
    return SketchBlocks(
        set_ids[sketch_ids],
        bands,
        np.maximum(n_spare, 0).astype(np.int32)[sketch_ids],
        keys,
    )


def dense_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of 64-bit words per set, wide enough that few differences cancel out."""
    sizes = np.array([len(shingles) for shingles in sets])
    n_words = int(sizes.max()) * BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    shingles = np.concatenate(sets)
    word_indices = offsets_to_segment_ids(sizes_to_offsets(sizes)) * n_words + (
        (shingles >> 6) % n_words
    ).astype(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sets), n_words)


def hamming_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from a dense sketch to each candidate sketch."""
    return np.bitwise_count(candidates ^ sketch).sum(axis=1, dtype=np.int64)


def meets_jaccard_threshold(n_differences, total_size, threshold: Fraction):
    """Check the Jaccard threshold given two sets' symmetric difference size and summed size."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return n_differences * (denominator + numerator) <= total_size * (
        denominator - numerator
    )


def are_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Check whether two sets meet the Jaccard similarity threshold, using integer arithmetic."""
    total_size = len(left) + len(right)
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return meets_jaccard_threshold(
        total_size - 2 * intersection_size, total_size, threshold
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _max_differences(smaller_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return _floor_multiply(smaller_size, 1 / threshold - 1)


def _floor_multiply(counts: np.ndarray, factor: Fraction) -> np.ndarray:
    return counts * factor.numerator // factor.denominator


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in eight-byte chunks, and return the hashes with per-text offsets."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, np.append(offsets, [len(data)] * 8), ord(" "))
    is_whitespace = (data == ord(" ")) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    n_chunks = (lengths + 7) >> 3
    chunk_offsets = sizes_to_offsets(n_chunks)
    bytes_read = 8 * places(chunk_offsets)
    bytes_remaining = np.repeat(lengths, n_chunks) - bytes_read
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    excess_bits = (8 * np.maximum(8 - bytes_remaining, 0)).view(np.uint64)
    values = uint64_view[np.repeat(starts, n_chunks) + bytes_read] << excess_bits
    hashes = np.add.reduceat(
        _mix(values + bytes_remaining.view(np.uint64) * GOLDEN_RATIO_64),
        chunk_offsets[:-1],
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31
