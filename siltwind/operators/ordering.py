"""Skew-resistant running totals, forward fills and row numbers over series of any length.

A plain window processes each series in a single task, however long it is. This module instead
range-partitions rows into blocks of roughly equal size, so a long series spans many blocks and
short ones share a block. The window runs within each block, and the aggregates carried over from
a series' preceding blocks are joined in.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from siltwind.operators.partitioning import task_count

MIN_BLOCK_ROWS = 10_000
MAX_BLOCK_ROWS = 2_000_000
MAX_BLOCKS = 16_384
SAMPLE_KEYS_PER_BLOCK = 48

LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

SortKeys = Sequence[Column | str]


def nulls_last(column: str) -> list[Column]:
    """Return sort keys that order a column ascending with nulls last."""
    return [F.col(column).isNull(), F.col(column)]


def with_preceding_aggregates(
    df: DataFrame,
    order_by: SortKeys,
    by: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    n_blocks: int | None = None,
    stored: DataFrame | None = None,
    earliest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add columns that aggregate the rows preceding each row in its series.

    The rows are shuffled once and returned globally sorted by series and ``order_by``. Keys and
    values are also scanned beforehand, so materialize an expensive input or pass ``stored``.

    Args:
        order_by: ascending sort keys, nulls first, that uniquely identify a row within its series.
        by: columns that identify a series; if empty, the whole table is one series.
        totals: new columns with the sum of an expression over preceding rows, or 0 if none.
        latest: new columns with an expression's last non-null value over preceding rows.
        n_blocks: number of blocks; derived from the row count by default.
        stored: a table to scan instead of ``df``, with the same keys and values.
        earliest: new columns with an expression's first non-null value over preceding rows.
    """
    totals, stored = totals or {}, df if stored is None else stored
    fill_specs = [
        (name, value, F.max_by, F.last) for name, value in (latest or {}).items()
    ]
    fill_specs += [
        (name, value, F.min_by, F.first) for name, value in (earliest or {}).items()
    ]
    key_cols = [F.col(col) if isinstance(col, str) else col for col in (*by, *order_by)]
    sort_key = F.struct(*(col.alias(f"k{i}") for i, col in enumerate(key_cols)))
    series_hash = F.xxhash64(F.lit(0), *by)
    bounds = _block_bounds(stored, sort_key, series_hash, n_blocks)
    blocked_df = _with_block(df, sort_key, bounds)
    scan_df = blocked_df if stored is df else _with_block(stored, sort_key, bounds)

    # Only a series that contains a boundary key can span blocks, so this table has at most two
    # rows per block and is safe to broadcast.
    block_window = _preceding_frame(
        Window.partitionBy("series_hash", *by).orderBy("block")
    )
    carryover_df = (
        scan_df.filter(series_hash.isin({bound.series for bound in bounds}))
        .groupBy("block", *by)
        .agg(
            F.max(series_hash).alias("series_hash"),
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                agg_fn(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value, agg_fn, _ in fill_specs
            ),
        )
        .select(
            F.struct("block", *by).alias("carried_to"),
            F.struct(
                *(F.sum(name).over(block_window).alias(name) for name in totals),
                *(
                    window_fn(name, True).over(block_window).alias(name)
                    for name, *_, window_fn in fill_specs
                ),
            ).alias("carried"),
        )
    )

    row_window = _preceding_frame(Window.partitionBy("block", *by).orderBy(*order_by))
    carryover, zero = F.col("carried"), F.lit(0)
    running_totals = {
        name: F.coalesce(F.sum(value).over(row_window), zero)
        + F.coalesce(carryover[name], zero)
        for name, value in totals.items()
    }
    local_fills = {
        name: window_fn(value, True).over(row_window)
        for name, value, _, window_fn in fill_specs
    }
    fills = {
        name: F.coalesce(local_fills[name], carryover[name]) for name in latest or {}
    }
    fills |= {
        name: F.coalesce(carryover[name], local_fills[name]) for name in earliest or {}
    }
    return (
        blocked_df.repartitionById(len(bounds) + 1, "block")
        .join(
            F.broadcast(carryover_df),
            F.struct("block", *by) == F.col("carried_to"),
            "left",
        )
        .withColumns(running_totals | fills)
        .drop("block", "carried_to", "carried")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: SortKeys,
    by: Sequence[str] = (),
    start: int = 0,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Number each series' rows in sort order from ``start``, via ``with_preceding_aggregates``."""
    numbered_df = with_preceding_aggregates(
        df, order_by, by, totals={output_col: F.lit(1)}, stored=stored
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + start)


def first_rows(
    df: DataFrame, n: int, order_by: SortKeys, output_col: str, start: int = 0
) -> DataFrame:
    """Return the first ``n`` sorted rows, numbered from ``start``. Each task emits at most n."""
    row_number = F.row_number().over(Window.orderBy(*order_by)) + (start - 1)
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _block_bounds(
    df: DataFrame, sort_key: Column, series_hash: Column, n_blocks: int | None
) -> list[Row]:
    """Return the sorted block boundary keys, each as JSON ``text`` with its ``series`` hash.

    Boundaries are estimated from a small sample of keys per block. They affect only how balanced
    the blocks are, not the result.
    """
    n_rows = df.count()
    target_blocks = n_blocks or task_count(
        df.sparkSession, n_rows, MIN_BLOCK_ROWS, MAX_BLOCK_ROWS
    )
    target_blocks = min(max(target_blocks, 2), MAX_BLOCKS, n_rows)
    if target_blocks <= 1:
        return []
    n_keys = target_blocks * SAMPLE_KEYS_PER_BLOCK
    sample = (
        df.sample(min(1.0, n_keys / n_rows), seed=0)
        .select(sort_key.alias("key"), series_hash.alias("series"))
        .orderBy("key")
        .limit(2 * n_keys)
        .select(F.to_json("key", LOSSLESS_JSON_OPTIONS).alias("text"), "series")
        .collect()
    )
    return [
        sample[len(sample) * block // target_blocks]
        for block in range(1, target_blocks)
        if sample
    ]


def _with_block(df: DataFrame, sort_key: Column, bounds: list[Row]) -> DataFrame:
    """Add ``block``, the number of boundaries less than the row's sort key.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    Each step embeds only the boundaries it may compare against, so each appears once in the plan.
    """
    array_type = ArrayType(df.select(sort_key).schema[0].dataType)
    block = F.col("block")
    df = df.withColumns({"block": F.lit(0), "sort_key": sort_key})
    for power in reversed(range(len(bounds).bit_length())):
        bounds_json = ",".join(
            bound.text for bound in bounds[2**power - 1 :: 2 ** (power + 1)]
        )
        bound = F.get(
            F.from_json(F.lit(f"[{bounds_json}]"), array_type, LOSSLESS_JSON_OPTIONS),
            block,
        )
        exceeds_bound = F.when(bound < F.col("sort_key"), 1).otherwise(0)
        df = df.withColumn("block", 2 * block + exceeds_bound)
    return df.drop("sort_key")
