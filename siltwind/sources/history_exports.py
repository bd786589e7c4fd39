"""Parse station history exports: tab-separated text with column names on the second line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORIGIN = ("export_id", "line_no")

HEADER_LINES = 2

# Maps each output column to its header name and the zero-based occurrence of that name.
LOGGER_COLUMNS = {
    "date_text": ("Date", 0),
    "time_text": ("Time", 0),
    "out_text": ("Out", 0),
    "hum_text": ("Hum", 0),
    "rain_text": ("Rain", 0),
    "speed_text": ("Speed", 0),
    "gust_text": ("Speed", 1),
}

SLASH_DATE_PATTERN = r"^\d+/\d+/\d+\z"


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each export into one row of strings per data line, or one rejected row if it has none.

    Columns are resolved from each export's own header. ``line_no`` is one-based and counts all
    lines. Empty and missing fields are null. Blank lines and repeated headers are skipped; any
    other line is rejected if its date is not three slash-separated groups of digits.
    """
    lines, line = F.col("lines"), F.col("line")
    header = F.split(F.get(lines, HEADER_LINES - 1), "\t")
    column_indexes = F.struct(
        *(
            _header_index(header, *source).alias(name)
            for name, source in LOGGER_COLUMNS.items()
        )
    )
    value_columns = [
        F.nullif(F.get("cells", F.col("places")[name]), F.lit("")).alias(name)
        for name in LOGGER_COLUMNS
    ]
    is_blank_or_header = (F.trim(line) == "") | F.array_contains("header_lines", line)
    has_date = F.col("date_text").rlike(SLASH_DATE_PATTERN)
    reason = (
        F.when(has_date, None)
        .when(line.isNull(), "no_rows")
        .otherwise("unreadable_date")
    )
    return (
        exports.withColumn("lines", F.split("body", r"\r?\n"))
        .select(
            "export_id",
            "station_id",
            column_indexes.alias("places"),
            F.slice(lines, 1, HEADER_LINES).alias("header_lines"),
            F.slice(lines, HEADER_LINES + 1, F.array_size(lines)).alias("data_lines"),
        )
        .select("*", F.posexplode_outer("data_lines").alias("offset", "line"))
        .withColumn("cells", F.split(line, "\t"))
        .select("*", *value_columns)
        .filter(line.isNull() | has_date | ~is_blank_or_header)
        .select(
            "export_id",
            (F.col("offset") + HEADER_LINES + 1).cast("bigint").alias("line_no"),
            "station_id",
            *LOGGER_COLUMNS,
            reason.alias("reason"),
            F.when(reason.isNotNull(), line).alias("content"),
        )
    )


def _header_index(header: Column, name: str, occurrence: int) -> Column:
    """Return the zero-based header index of the given occurrence of ``name``, or null if absent."""
    matches = F.transform(header, lambda field, index: F.when(field == name, index))
    return F.get(F.array_compact(matches), occurrence)
