"""Parse the raw text columns of station downloads into typed readings."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import NO_SIGNAL_MARKER
from siltwind.functions.numbers import parse_number, truncate_to_int
from siltwind.functions.times import parse_twelve_hour_time
from siltwind.operators.ordering import with_preceding_aggregates
from siltwind.schemas import INT, READING_MEASURES

# Raw text column that each measure is parsed from.
MEASURE_CELLS = {
    "temp_out": "out_text",
    "hum_out": "hum_text",
    "rainfall_mm": "rain_text",
    "wind_speed_avg": "speed_text",
    "wind_speed_hi": "gust_text",
}


def with_times(df: DataFrame, parse_date: Callable[[Column], Column]) -> DataFrame:
    """Replace the raw date and time with ``date_time``, marking unparseable rows as rejected."""
    reason = F.col("reason")
    parse_error = F.when(F.col("day").isNull(), "unreadable_date").when(
        F.col("date_time").isNull(), "unreadable_time"
    )
    raw_json = F.to_json(F.struct("date_text", "time_text", *MEASURE_CELLS.values()))
    content = F.when(reason.isNotNull(), F.col("content")).when(
        parse_error.isNotNull(), raw_json
    )
    return (
        df.withColumn("day", parse_date(F.col("date_text")))
        .withColumn(
            "date_time", parse_twelve_hour_time(F.col("day"), F.col("time_text"))
        )
        .withColumns({"reason": F.coalesce(reason, parse_error), "content": content})
        .drop("day", "date_text", "time_text")
    )


def before_cutoff(df: DataFrame, cutoff: date) -> DataFrame:
    """Filter to rows dated strictly before the cutoff."""
    return df.filter(F.col("date_time") < F.lit(cutoff).cast("timestamp_ntz"))


def no_signal_as_null(df: DataFrame) -> DataFrame:
    """Parse the measures, leaving no-signal sentinels null and counting them in ``n_sentinels``."""
    n_sentinels = sum(
        _is_no_signal(F.col(raw_col)).cast("int") for raw_col in MEASURE_CELLS.values()
    )
    parsed_cols = {measure: _value(measure) for measure in MEASURE_CELLS}
    return df.withColumns(parsed_cols | {"n_sentinels": n_sentinels}).drop(
        *MEASURE_CELLS.values()
    )


def fill_no_signal(df: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Parse the measures and forward-fill no-signal sentinels within each station.

    Rows are ordered by time and then by ``tiebreakers``, across downloads. Empty and unparseable
    values are carried forward too, so sentinels that follow them stay null.
    """
    # Wrap values in a struct to distinguish a null value from a sentinel, which is a null struct.
    wrapped_cols = {
        measure: F.when(
            ~_is_no_signal(F.col(raw_col)), F.struct(_value(measure).alias("value"))
        )
        for measure, raw_col in MEASURE_CELLS.items()
    }
    previous_cols = {f"previous_{measure}": F.col(measure) for measure in wrapped_cols}
    parsed_df = df.withColumns(wrapped_cols).drop(*MEASURE_CELLS.values())
    return (
        with_preceding_aggregates(
            parsed_df,
            ["date_time", *tiebreakers],
            by=["station_id"],
            latest=previous_cols,
        )
        .withColumns(
            {
                name: F.coalesce(name, f"previous_{name}")["value"]
                for name in wrapped_cols
            }
        )
        .drop(*previous_cols)
    )


def cell_quality(
    df: DataFrame, tiebreakers: Sequence[str], columns: dict[str, str]
) -> DataFrame:
    """Count values by category and find the longest sentinel run, per station and column.

    ``columns`` maps each reported name to its raw column. No-signal sentinels belong to the same
    run if the same number of non-sentinel values precedes them (gaps and islands).
    """
    non_sentinel_flags = {
        f"{raw_col}_run": (~_is_no_signal(F.col(raw_col))).cast("int")
        for raw_col in columns.values()
    }
    column_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(raw_col).alias("cell"),
                F.when(_is_no_signal(F.col(raw_col)), F.col(f"{raw_col}_run")).alias(
                    "run"
                ),
            )
            for name, raw_col in columns.items()
        )
    )
    count_cols = ("n_rows", "n_number", "n_sentinel", "n_missing")
    n_unreadable = (
        F.col("n_rows") - F.col("n_number") - F.col("n_sentinel") - F.col("n_missing")
    )
    return (
        with_preceding_aggregates(
            df,
            ["date_time", *tiebreakers],
            by=["station_id"],
            totals=non_sentinel_flags,
        )
        .select("station_id", F.inline(column_structs))
        .groupBy("station_id", "column_name", "run")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(parse_number(F.col("cell"))).alias("n_number"),
            F.count("run").alias("n_sentinel"),
            F.count_if(F.col("cell").isNull()).alias("n_missing"),
        )
        .groupBy("station_id", "column_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.sum(n_unreadable).alias("n_unreadable"),
            F.max("n_sentinel").alias("longest_sentinel_run"),
        )
    )


def _is_no_signal(raw_value: Column) -> Column:
    return raw_value.eqNullSafe(NO_SIGNAL_MARKER)


def _value(measure: str) -> Column:
    number = parse_number(F.col(MEASURE_CELLS[measure]))
    return truncate_to_int(number) if READING_MEASURES[measure] == INT else number
