"""Fixtures for the test corpus and the public tokenizers used as reference implementations."""

from base64 import b64decode
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from siltwind.llm import plans, pretokens
from siltwind.llm.tokenizer import vocabulary_file


@pytest.fixture(scope="session")
def corpus(medium_data):
    """Return the test corpus as a mapping from document ID to text."""
    table = pq.read_table(f"{medium_data}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_file(plans.TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def ranks_path():
    return vocabulary_file(plans.MULTILINGUAL_RANKS)


@pytest.fixture(scope="session")
def ranked_encoding(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
