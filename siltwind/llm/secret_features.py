"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, or one punctuation mark. Its features describe its own
shape, the shapes and words around it, and whether its file looks like prose, data or configuration.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from siltwind.llm.batches import flatten_bytes, offsets_to_segment_ids

TABLE_BITS = 15
N_TEMPLATES = 14
N_FEATURES = N_TEMPLATES << TABLE_BITS
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Character class bit flags. A token's class mask is the bitwise OR of its characters' classes.
HEX_LETTER, LOWER, UPPER, DIGIT, ACCENTED, MARK = (1 << bit for bit in range(6))
CHARACTER_CLASSES = {
    HEX_LETTER: "abcdef",
    LOWER: string.ascii_lowercase[6:],
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    MARK: string.punctuation,
}
LENGTH_BIN_EDGES = (2, 4, 6, 8, 12, 16, 17, 20, 24, 32)
TRANSITION_BIN_EDGES = (1, 2, 3, 5, 8, 12)
FILE_FRACTION_BIN_EDGES = (0.01, 0.1, 0.3)


class Tokens:
    """A tokenized batch: token byte ``starts`` and ``stops``, and per-text token ``offsets``."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(texts)
        self.data = np.insert(data, np.append(text_offsets, [len(data)] * 8), ord("\n"))
        self.text_starts = text_offsets + np.arange(1, len(text_offsets) + 1)
        self.classes = _classify_bytes(self.data)
        is_punct = self.classes == MARK
        in_token = self.classes > 0
        is_boundary = (in_token[1:] != in_token[:-1]) | is_punct[1:] | is_punct[:-1]
        self.starts = np.flatnonzero(is_boundary & in_token[1:]) + 1
        self.stops = np.flatnonzero(is_boundary & in_token[:-1]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.text = offsets_to_segment_ids(self.offsets)

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature indices for each feature template."""
        for template, values in enumerate(self._templates()):
            yield values & ((1 << TABLE_BITS) - 1) | template << TABLE_BITS

    def code_points_before(
        self, token_indices: np.ndarray, byte_positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions at the given tokens to code point offsets within their texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_starts[self.text[token_indices]]
        n_continuations = np.searchsorted(
            continuations, byte_positions
        ) - np.searchsorted(continuations, text_starts)
        return byte_positions - text_starts - n_continuations

    def _templates(self) -> Iterator[np.ndarray]:
        class_mask = np.bitwise_or.reduceat(self.classes, self.starts).astype(np.int32)
        is_punct = class_mask == MARK
        length_bin = _bucketize(self.stops - self.starts, LENGTH_BIN_EDGES)
        is_adjacent = (self.classes[self.starts - 1] > 0).astype(np.int32)
        coarse_shape = (
            np.where(is_punct, 64 + self.data[self.starts], class_mask) << 1
            | is_adjacent
        )
        shape = coarse_shape << 4 | length_bin
        word_hash = self._words()
        yield from (np.zeros_like(shape), coarse_shape, shape, word_hash)
        yield class_mask << 8 | length_bin << 4 | _bucketize(
            self._switches(), TRANSITION_BIN_EDGES
        )

        prev_shape = self._shifted(coarse_shape, 1)
        next_shape = self._shifted(coarse_shape, -1)
        yield prev_shape
        yield prev_shape * 509 + self._shifted(shape, 2)
        yield next_shape * 509 + self._shifted(shape, -2)

        # Preceding words, skipping punctuation: "key" precedes "value" in key": "value
        prev_word_idx = np.maximum.accumulate(
            np.where(is_punct, 0, np.arange(1, len(word_hash) + 1))
        )
        prev_word_idx = self._shifted(prev_word_idx, 1) - 1
        in_same_text = prev_word_idx >= self.offsets[self.text]
        prev_hash = word_hash[prev_word_idx] * in_same_text
        yield from (
            prev_hash,
            prev_hash[prev_word_idx] * in_same_text,
            prev_hash * 31 + prev_shape,
        )
        yield from (prev_hash * 31 + coarse_shape, self._shifted(word_hash, -1))

        is_assignment = np.isin(self.data[self.starts], list(b"=:"))
        file_kind = 0
        for indicator in (is_punct, is_assignment, class_mask & DIGIT > 0):
            counts = np.diff(np.searchsorted(np.flatnonzero(indicator), self.offsets))
            fractions = counts / np.maximum(np.diff(self.offsets), 1)
            file_kind = file_kind << 2 | np.searchsorted(
                FILE_FRACTION_BIN_EDGES, fractions
            ).astype(np.int32)
        yield file_kind[self.text] << 9 | coarse_shape

    def _words(self) -> np.ndarray:
        """Return a case-insensitive hash of each token's first eight bytes."""
        byte_windows = np.ndarray(
            len(self.data) - 7, "<u8", self.data | 0x20, strides=(1,)
        )
        excess_bits = (8 * np.maximum(8 - (self.stops - self.starts), 0)).view(
            np.uint64
        )
        prefixes = byte_windows[self.starts] << excess_bits >> excess_bits
        return (prefixes * HASH_MULTIPLIER >> (64 - TABLE_BITS)).astype(np.int32)

    def _switches(self) -> np.ndarray:
        """Count each token's transitions to or from digits or uppercase, common in random strings."""
        case = self.classes & (UPPER | DIGIT)
        in_word = self.classes & (MARK - 1) > 0
        transitions = np.flatnonzero(
            (case[1:] != case[:-1]) & in_word[1:] & in_word[:-1]
        )
        return np.bincount(
            np.searchsorted(self.stops, transitions, "right"), None, len(self.stops)
        )

    def _shifted(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Return the value ``lag`` tokens earlier in the same text, or 0 if there is none."""
        shifted = np.roll(values, lag)
        padding_idx = np.add.outer(
            self.offsets, np.arange(min(lag, 0), max(lag, 0))
        ).ravel()
        shifted[padding_idx[(padding_idx >= 0) & (padding_idx < len(values))]] = 0
        return shifted


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify bytes. Three- and four-byte characters (curly quotes, CJK, emoji) are separators."""
    table = np.zeros(256, np.uint8)
    table[0x80:] = ACCENTED
    for char_class, characters in CHARACTER_CLASSES.items():
        table[list(characters.encode())] = char_class
    classes = np.frombuffer(bytearray(data).translate(table.tobytes()), np.uint8)
    lead_idx = np.flatnonzero(data >= 0xE0)
    classes[
        np.concatenate(
            [lead_idx, lead_idx + 1, lead_idx + 2, lead_idx[data[lead_idx] >= 0xF0] + 3]
        )
    ] = 0
    return classes


def _bucketize(counts: np.ndarray, bin_edges: tuple[int, ...]) -> np.ndarray:
    table = np.searchsorted(bin_edges, np.arange(bin_edges[-1] + 1), "right").astype(
        np.int32
    )
    return table.take(counts, mode="clip")
