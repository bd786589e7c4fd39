"""Hilbert curve sharding over multiple metadata columns.

Neighbours on the curve are close in every dimension. Range partitioning on it therefore gives each
shard and file a narrow range of each column, enabling file skipping for filters on any of them.
"""

import json
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType, TimestampType

from siltwind.llm.scratch import settle
from siltwind.operators.ordering import with_preceding_aggregates
from siltwind.session import run_concurrently
from siltwind.storage import files
from siltwind.storage.scratch import materialize, scratch_scope
from siltwind.storage.tables import no_rows

FILE_BYTES = 256 << 20
PLACEMENT_COLUMNS = ("doc_id", "size", "curve", "position", "shard", "slot")


def text_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def place(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    balance_by: Literal["rows", "bytes"] = "bytes",
    bits: int = 8,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign documents to shards in Hilbert curve order.

    Returns one row per document: ``doc_id``, ``size``, ``curve``, ``position``, ``shard`` and
    ``slot``. Ties on the Hilbert index are broken by id, so a skewed index value can span several
    shards. ``position`` is the cumulative size of the preceding documents, and ``slot`` is the
    zero-based index within a shard. Nulls sort first in their dimension and NaN last. Rows are
    deduplicated. With fewer documents than shards some shards stay empty, and empty input returns
    no rows. The documents are read once, and no text is shuffled.

    Args:
        dimensions: numeric, string, date or timestamp columns to cluster by.
        balance_by: ``rows`` makes row counts differ by at most one, ``bytes`` keeps each shard
            within one document of the mean shard size.
        bits: each dimension is quantized into ``2 ** bits`` cells of about equal row counts.
        keep: narrow columns to pass through, unless their names collide with an output column.
    """
    if balance_by not in ("rows", "bytes") or n_shards < 1:
        raise ValueError("give at least one shard, and 'rows' or 'bytes' as the law")
    if not (1 <= bits <= 16 and 1 <= bits * len(dimensions) <= 63):
        raise ValueError("give 1 to 16 bits a dimension, and at most 63 in all")
    axes = {f"axis{i}": _to_sort_key(docs, name) for i, name in enumerate(dimensions)}
    metadata = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        F.struct(
            text_size().alias("size"), *(c for c in keep if c not in PLACEMENT_COLUMNS)
        ).alias("row"),
        *(value.alias(axis) for axis, value in axes.items()),
    )
    metadata = settle(metadata.distinct(), "metadata")
    curve = _hilbert_index_column(metadata, list(axes), bits).alias("curve")
    points = settle(metadata.select("doc_id", "row", curve), "curve-points")

    weights = {"rank": F.lit(1), "position": F.col("row.size")}
    offset_col = "position" if balance_by == "bytes" else "rank"
    total_weight = points.agg(F.sum(weights[offset_col])).first()[0] or 1
    ranked = with_preceding_aggregates(points, ["curve", "doc_id"], totals=weights)
    doubled_midpoint = (2 * F.col(offset_col) + weights[offset_col]).cast("decimal(26)")
    shard = F.call_function(
        "div", doubled_midpoint * n_shards, F.lit(2 * total_weight)
    ).cast("int")
    sharded = settle(ranked.withColumn("shard", shard), "curve-runs")

    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = (F.col("rank") - F.col("first_rank")).alias("slot")
    placement = sharded.join(F.broadcast(first_ranks), "shard")
    return placement.select("doc_id", "row.*", "curve", "position", "shard", slot)


def write_shards(
    docs: DataFrame,
    placement: DataFrame,
    dimensions: Sequence[str],
    path: str,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write the sharded documents to ``path``, which must not exist, and return the manifest.

    ``documents/shard=N`` holds a shard as Parquet files whose names and rows are in slot order. Each
    file is written by one task and exceeds ``file_bytes`` of text by less than one document,
    regardless of shard size. ``manifest`` is written last. It lists each ``file`` with its ``shard``,
    ``n_rows`` and the structs ``low`` and ``high``: the min and max of each dimension, ignoring nulls.

    Existing ``shard`` and ``slot`` columns are overwritten. Rows are deduplicated by ``doc_id``, and
    empty input produces an empty manifest.
    """
    if file_bytes < 1:
        raise ValueError("a file must hold at least one byte")
    spark = docs.sparkSession
    path = files.plain_path(path)
    partition_id = F.col("shard") + F.call_function(
        "div", "position", F.lit(file_bytes)
    )
    assignments = placement.select(
        "doc_id", "shard", "slot", partition_id.cast("int").alias("run")
    )
    max_partition_id = assignments.agg(F.max("run")).first()[0] or 0
    rows = docs.drop("shard", "slot").select("doc_id", F.struct("*").alias("row"))
    ordered = (
        rows.dropDuplicates(["doc_id"])
        .join(assignments, "doc_id")
        .repartitionById(max_partition_id + 1, "run")
        .sortWithinPartitions("shard", "slot")
        .select("row.*", "slot", "shard")
    )
    ordered.write.mode("errorifexists").partitionBy("shard").parquet(
        f"{path}/documents"
    )
    files.write_text(spark, f"{path}/schema.json", ordered.schema.json())
    written = spark.read.schema(ordered.schema).parquet(f"{path}/documents")
    _build_manifest(written, dimensions).write.mode("errorifexists").parquet(
        f"{path}/manifest"
    )
    return spark.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the documents whose dimensions fall within the given inclusive ranges.

    Files pruned by the manifest are neither listed nor opened. Nulls never match a range, and
    without ranges all documents are read. Raises ``MissingInputError`` if there is no manifest.
    """
    files.require_path(spark, f"{path}/manifest", "manifest of shards")
    manifest, predicate = spark.read.parquet(f"{path}/manifest"), F.lit(True)
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
        )
        predicate &= F.col(name).between(low, high)
    file_paths = [
        f"{path}/documents/{file}" for (file,) in manifest.select("file").collect()
    ]
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/schema.json"))
    )
    if not file_paths:
        return no_rows(spark, schema)
    reader = spark.read.schema(schema).option("basePath", f"{path}/documents")
    return reader.parquet(*file_paths).filter(predicate)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point in a dimensions-by-points matrix.

    Based on J. Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and
    axis swaps, interleave the bits, and decode the resulting Gray code.
    """
    axes = cells.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((axis >> level) ^ index) & 1
    return index


def _build_manifest(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    file = F.substring_index(F.input_file_name(), "/", -2).alias("file")
    rows = docs.select(file, "shard", F.struct(*dimensions).alias("at"))
    return rows.groupBy("file", "shard").agg(
        F.count("*").alias("n_rows"),
        *(
            F.struct(
                *(agg_fn(F.col("at")[name]).alias(name) for name in dimensions)
            ).alias(bound)
            for bound, agg_fn in (("low", F.min), ("high", F.max))
        ),
    )


def _hilbert_index_column(rows: DataFrame, axes: Sequence[str], bits: int) -> Column:
    with scratch_scope(rows.sparkSession):
        axis_bins = run_concurrently(
            rows.sparkSession,
            [partial(_compute_quantile_cells, rows, a, bits) for a in axes],
        )

    @F.arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        cells = [_quantize(column, *bins) for column, bins in zip(columns, axis_bins)]
        return pa.array(hilbert_index(np.array(cells), bits))

    return curve_index(*axes)


def _to_sort_key(docs: DataFrame, name: str) -> Column:
    """Convert a column to a key that sorts the same way in Python and Spark."""
    data_type = docs.select(name).schema[0].dataType
    if isinstance(data_type, FractionalType):
        return F.nanvl(F.col(name).cast("double"), F.lit(float("inf")))
    return F.unix_micros(name) if isinstance(data_type, TimestampType) else F.col(name)


def _compute_quantile_cells(
    rows: DataFrame, axis: str, bits: int
) -> tuple[list, list[int]]:
    """Return the lower bounds and indices of the non-empty quantile cells.

    A value's cell is derived from its exact midpoint percentile rank, so it does not depend on
    partitioning, and a low-cardinality column still spans the whole axis.
    """
    counts = materialize(rows.groupBy(F.col(axis).alias("value")).count(), "dimension")
    n_rows = counts.agg(F.sum("count")).first()[0] or 1
    ranked = with_preceding_aggregates(
        counts, ["value"], totals={"before": F.col("count")}
    )
    cell = F.floor((F.col("before") + F.col("count") / 2) / n_rows * (1 << bits)).alias(
        "cell"
    )
    cell_bounds = sorted(
        ranked.dropna(subset="value").groupBy(cell).agg(F.min("value")).collect()
    )
    return [lower_bound for _, lower_bound in cell_bounds], [
        cell for cell, _ in cell_bounds
    ]


def _quantize(column: pa.Array, lower_bounds: list, cells: list[int]) -> np.ndarray:
    encoded = column.dictionary_encode()
    cell_lookup = [
        cells[bisect_right(lower_bounds, value, 1) - 1]
        for value in encoded.dictionary.to_pylist()
    ]
    return (
        pa.array(cell_lookup, pa.int64()).take(encoded.indices).fill_null(0).to_numpy()
    )
