"""Vocabulary file lookup and pre-token encoding with the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from siltwind.llm.batches import to_list_array, sizes_to_offsets

PRETOKENS_PER_CALL = 1_000


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "give a folder of vocabulary files, or name one in TOKENIZER_DIR"
        )
    return str(Path(folder) / name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON for broadcasting, so executors need no copy of the file.

    Raises ``ValueError`` unless the tokenizer splits texts the way ``pretokens.split`` does.
    """
    text = Path(path).read_text(encoding="utf-8")
    config = json.loads(text)
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return text


def get_special_tokens(tokenizer_json: str) -> list[str]:
    """Return the added tokens, which encode as a single token wherever they appear."""
    return [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]


def load(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pretokens(tokenizer: Tokenizer, pretokens: pa.Array) -> pa.ListArray:
    """Encode each pre-token as a list of token ids."""
    chunks = [pa.array([], pa.list_(pa.uint32()))]
    for start in range(0, len(pretokens), PRETOKENS_PER_CALL):
        words = (
            pretokens[start : start + PRETOKENS_PER_CALL].cast(pa.string()).to_pylist()
        )
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(encoding.word_ids, minlength=len(words))
        chunks.append(
            to_list_array(np.array(encoding.ids, np.uint32), sizes_to_offsets(sizes))
        )
    return pa.concat_arrays(chunks)
