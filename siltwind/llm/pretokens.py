"""Split texts into pre-tokens, the substrings that byte-level BPE encodes independently.

Pre-tokens repeat in natural text, so the tokenization operators encode each distinct one once.
Splitting then dominates the runtime, so it is vectorized instead of matching a regex per pre-token.
"""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from siltwind.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
)

# The standard byte-level BPE pattern that ``split`` implements, and its contraction suffixes.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Bytes of text that share one pre-token dictionary.
BLOCK_BYTES = 32 << 20

LETTER, NUMBER, OTHER, SPACE = range(4)


def split(texts: pa.Array, special_tokens: Sequence[str] = ()) -> pa.ListArray:
    """Return the ``PATTERN`` matches in each text as bytes, keeping ``special_tokens`` intact."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    special_spans = _find_special_tokens(raw, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

    categories = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= (categories[1:] != categories[:-1]) & (data[:-1] != ord(" "))

    # Split off the last character of a whitespace run when non-whitespace follows it.
    is_whitespace = categories == SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    while (is_continuation := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    for start, stop in map(re.Match.span, CONTRACTION.finditer(raw)):
        if is_start[start] and not is_boundary[start + 1 : stop].any():
            is_start[start + 1], is_start[stop] = False, True
    for start, stop in special_spans:
        is_start[start + 1 : stop] = False

    pretoken_offsets = np.flatnonzero(is_start)
    return to_list_array(
        to_binary_array(data, pretoken_offsets),
        np.searchsorted(pretoken_offsets, offsets),
    )


def dictionary_encode(
    text_batches: Iterable[pa.Array], special_tokens: Sequence[str] = ()
) -> tuple[pa.BinaryArray, list[pa.ListArray]]:
    """Return a dictionary of the batches' distinct pre-tokens, and each text as indices into it."""
    encoded, batch_offsets = [], []
    for texts in text_batches:
        pretokens = split(texts, special_tokens)
        encoded.append(pretokens.values.dictionary_encode())
        batch_offsets.append(pretokens.offsets.to_numpy())
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    # Workers are reused across tasks, and Arrow would otherwise retain the hash tables' memory.
    pa.default_memory_pool().release_unused()
    return encoded[0].dictionary, [
        to_list_array(batch.indices, offsets)
        for batch, offsets in zip(encoded, batch_offsets)
    ]


def expand_to_token_ids(
    encoded_texts: pa.ListArray, token_ids: pa.ListArray
) -> pa.ListArray:
    """Expand ``dictionary_encode`` output to token ids, given the ids of each distinct pre-token."""
    indices, offsets = flatten_lists(encoded_texts)
    expanded = token_ids.take(indices)
    return to_list_array(
        expanded.flatten(),
        sizes_to_offsets(expanded.value_lengths().to_numpy())[offsets],
    )


def _find_special_tokens(
    raw: bytes, offsets: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    """Return the start and end offsets of leftmost-longest special token matches in each text."""
    present_tokens = sorted(
        (s for s in map(str.encode, special_tokens) if s in raw), key=len, reverse=True
    )
    spans = []
    if present_tokens:
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, stop in zip(offsets, offsets[1:]):
            spans += map(re.Match.span, pattern.finditer(raw, start, stop))
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the category of the character it belongs to."""
    categories = _classify_characters(range(128)).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct = np.unique(code_points)
    byte_widths = 2 + (code_points >= 0x800).astype(np.int64) + (code_points >= 0x10000)
    categories[non_ascii] = np.repeat(
        _classify_characters(distinct)[np.searchsorted(distinct, code_points)],
        byte_widths,
    )
    return categories


def _classify_characters(code_points: Iterable[int]) -> np.ndarray:
    """Classify code points by probing the tokenizer library, so that its Unicode tables apply."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}

    def classify(character: str) -> int:
        matches = (
            category
            for category, sample in samples.items()
            if len(pre_tokenize(sample + character)) == 1
        )
        return next(matches, SPACE)

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)
