"""Shards are balanced ranges of a valid Hilbert curve and allow file skipping on any dimension."""

import math
import zlib
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from siltwind.llm import plans, sharding
from siltwind.storage.files import MissingInputError
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import values


def collect_in_curve_order(placement_df):
    """Collect rows in Hilbert curve order, asserting that shards and slots follow that order."""
    rows = sorted(placement_df.collect(), key=lambda row: (row.curve, row.doc_id))
    shard_counts = Counter()
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    for row in rows:
        assert row.slot == shard_counts[row.shard]
        shard_counts[row.shard] += 1
    return rows


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.indices([1 << bits] * n_dimensions).reshape(n_dimensions, -1)
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert set(np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0)) == {1}


def test_row_counts_are_balanced_with_skewed_and_edge_case_values(spark):
    texts = EDGE_CASE_TEXTS * 3
    docs = documents(
        spark,
        texts,
        source=["hot", "hot", None, "é"] * 12,
        quality=[0.5, 0.5, math.nan, None] * 12,
        seen=[date(2020, 1, 1)] * 48,
    )
    dimensions = ["source", "quality", "seen"]
    keep_columns = ["text", "rank", "slot"]
    rows = collect_in_curve_order(
        sharding.place(docs, dimensions, 7, "rows", keep=keep_columns)
    )
    assert [(row.text, row.rank) for row in sorted(rows)] == [
        (text, "clash") for text in texts
    ]
    assert sorted(Counter(row.shard for row in rows).values()) == [6] + [7] * 6
    assert [row.size for row in sorted(rows)] == [
        len((text or "").encode()) + 1 for text in texts
    ]


def test_shards_are_balanced_by_bytes_and_support_file_skipping(spark, tmp_path):
    x, y, lengths = np.random.default_rng(0).integers(0, 1_000, (3, 2_000))
    docs = documents(spark, ["w" * n for n in lengths], x=x**3, y=y)
    placement_df = sharding.place(docs, ["x", "y"], 16)
    shard_bytes = Counter()
    for row in collect_in_curve_order(placement_df):
        shard_bytes[row.shard] += row.size
    assert all(
        abs(shard_bytes[shard] - shard_bytes.total() / 16) <= 1_000
        for shard in range(16)
    )

    path = str(tmp_path / "shards")
    manifest = sharding.write_shards(
        docs, placement_df, ["x", "y"], path, file_bytes=20_000
    ).collect()
    written_rows = []
    for entry in sorted(manifest, key=lambda entry: (entry.shard, entry.file)):
        rows = pq.ParquetFile(f"{path}/documents/{entry.file}").read().to_pylist()
        assert (
            len(rows) == entry.n_rows
            and sum(len(row["text"]) + 1 for row in rows) < 21_000
        )
        written_rows += [(entry.shard, row["slot"], row["doc_id"]) for row in rows]
    assert written_rows == values(placement_df, "shard", "slot", "doc_id")

    for column, upper_bound in (("x", 150**3), ("y", 150)):
        filtered_df = sharding.read_shards(spark, path, {column: (0, upper_bound)})
        assert len(filtered_df.inputFiles()) < len(manifest) / 3
        expected_df = docs.filter(docs[column] <= upper_bound)
        assert values(filtered_df, "doc_id", "text", "row") == values(
            expected_df, "doc_id", "text", "row"
        )


@pytest.mark.parametrize("texts", [[], [None, "", "a", "a"]], ids=["empty", "odd"])
def test_shard_round_trip_preserves_documents_and_schema(spark, tmp_path, texts):
    docs = documents(spark, texts)
    path = str(tmp_path / "shards")
    with pytest.raises(MissingInputError):
        sharding.read_shards(spark, path, {})
    duplicated_df = docs.union(docs)
    sharding.write_shards(
        duplicated_df, sharding.place(duplicated_df, ["text"], 2), ["text"], path
    )
    unfiltered_df = sharding.read_shards(spark, path, {})
    assert values(unfiltered_df, "doc_id", "text") == list(enumerate(texts))
    out_of_range_df = sharding.read_shards(spark, path, {"text": ("x", "z")})
    assert out_of_range_df.isEmpty() and out_of_range_df.dtypes == unfiltered_df.dtypes


@pytest.mark.parametrize("n_docs", [0, 2])
def test_fewer_documents_than_shards(spark, n_docs):
    rows = collect_in_curve_order(
        sharding.place(documents(spark, [None] * n_docs), ["text"], 16)
    )
    assert len({row.shard for row in rows}) == n_docs


def test_corpus_is_balanced_across_sixteen_shards(spark, medium_data, corpus):
    rows = plans.assign_hilbert_shards(spark, medium_data).collect()
    counts = Counter(row.shard for row in rows)
    encoded = (
        (doc_id, (text or "").encode()) for doc_id, text in sorted(corpus.items())
    )
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert sorted(row[:3] for row in rows) == expected
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
