"""Test that block-partitioned operations match a sequential pass over each series."""

from datetime import datetime, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siltwind.operators.history import cell_quality, fill_no_signal, no_signal_as_null
from siltwind.operators.ordering import with_preceding_aggregates
from siltwind.operators.readings import with_sequence_numbers
from siltwind.schemas import BIGINT, STRING, TIMESTAMP, record
from siltwind.storage.tables import create_small_dataframe
from tests.support import values

START = datetime(2022, 1, 1)

series_rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "", 'a"\\', "ñ"]),
        st.none() | st.integers(0, 5),
        st.none() | st.integers(-9, 9),
    ),
    max_size=60,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(series_rows_strategy, st.integers(1, 20))
@example([("", 0, 7)] + [("", 1, None)] * 40, 9)
def test_preceding_aggregates_are_independent_of_block_count(
    spark, series_rows, n_blocks
):
    rows = [
        {
            "id": row_id,
            "series": series,
            "time": (
                None if offset_us is None else START + timedelta(microseconds=offset_us)
            ),
            "value": value,
        }
        for row_id, (series, offset_us, value) in enumerate(series_rows)
    ]
    expected, values_by_series = [], {}
    for row in sorted(rows, key=lambda row: (row["time"] or datetime.min, row["id"])):
        preceding = values_by_series.setdefault(row["series"], [])
        expected.append(
            (row["id"], sum(preceding), preceding[-1] if preceding else None)
        )
        if row["value"] is not None:
            preceding.append(row["value"])

    df = create_small_dataframe(
        spark, rows, record(id=BIGINT, series=STRING, time=TIMESTAMP, value=BIGINT)
    )
    value = F.col("value")
    result_df = with_preceding_aggregates(
        df, ["time", "id"], ["series"], {"sum": value}, {"last": value}, n_blocks
    )
    assert values(result_df, "id", "sum", "last") == sorted(expected)


def test_large_series_with_tied_timestamps_is_partitioned_evenly_and_in_order(spark):
    df = spark.range(100_000).select(
        "id", F.lit(1).alias("series"), F.lit(0).alias("time")
    )
    ranked_df = with_preceding_aggregates(
        df, ["time", "id"], ["series"], {"rank": F.lit(1)}, n_blocks=50
    )
    partition_stats = values(
        ranked_df.groupBy(F.spark_partition_id()).agg(
            F.min("rank"), F.count("*"), F.count_if(F.col("rank") != F.col("id"))
        )
    )
    _, min_ranks, row_counts, mismatch_counts = zip(*partition_stats)
    assert (
        len(partition_stats) == 50
        and max(row_counts) < 4_000
        and not any(mismatch_counts)
    )
    assert list(min_ranks) == sorted(min_ranks)


def test_sequence_columns_use_one_shuffle_each_without_materializing(spark):
    readings_df = spark.range(300).selectExpr(
        "id AS reading_id",
        "id % 3 AS station_id",
        "timestamp_seconds(-id) AS date_time",
    )
    numbered_df = with_sequence_numbers(readings_df)
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange shufflepartitionidpassthrough") == 2
        and not numbered_df.inputFiles()
    )
    expected = [(i, 300 - i, (299 - i) // 3) for i in range(300)]
    assert values(numbered_df, "reading_id", "row_id", "station_index") == expected


def make_logger_cells_df(spark, cells):
    rows = [
        (1, START + timedelta(hours=index), index // 2, index, *[cell] * 5)
        for index, cell in enumerate(cells)
    ]
    text_ddl = ", ".join(
        f"{name}_text string" for name in ("out", "hum", "rain", "speed", "gust")
    )
    schema = f"station_id bigint, date_time timestamp_ntz, download int, line int, {text_ddl}"
    return spark.createDataFrame(rows, schema)


def test_no_signal_is_forward_filled_from_last_non_sentinel_even_if_null(spark):
    df = make_logger_cells_df(
        spark, ["---", "5.7", "---", None, "---", "7", "ERR", "---"]
    )
    filled_rows = values(
        fill_no_signal(df, ["download", "line"]), "line", "temp_out", "hum_out"
    )
    assert [row[1] for row in filled_rows] == [
        None,
        5.7,
        5.7,
        None,
        None,
        7,
        None,
        None,
    ]
    assert [row[2] for row in filled_rows] == [None, 5, 5, None, None, 7, None, None]


def test_no_signal_sentinel_can_be_converted_to_null(spark):
    typed_df = no_signal_as_null(make_logger_cells_df(spark, ["5", "---", " ---"]))
    expected = [(0, 5, 0), (1, None, 5), (2, None, 0)]
    assert values(typed_df, "line", "hum_out", "n_sentinels") == expected


def test_no_signal_runs_span_downloads_and_end_at_any_non_sentinel(spark):
    df = make_logger_cells_df(
        spark, ["1", "---", "---", "---", None, "---", "---", "", "---"]
    )
    report_df = cell_quality(df, ["download", "line"], {"Out": "out_text"})
    assert values(report_df) == [(1, "Out", 9, 1, 6, 1, 1, 3)]
