"""Parse station history documents in column-oriented JSON: ``{column: {row index: value}}``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.functions.json_text import quote_numbers, with_parsed_object
from siltwind.schemas import HISTORY_BODY, record

ORIGIN_COLUMNS = ("document_id", "row_index")

# Maps the data logger's column names to output column names.
LOGGER_COLUMNS = {
    "Date": "date_text",
    "Time": "time_text",
    "Out": "out_text",
    "Hum": "hum_text",
    "Rain": "rain_text",
    "Speed": "speed_text",
    "Speed.1": "gust_text",
}


def parse_documents(
    documents: DataFrame, columns: Mapping[str, str] = LOGGER_COLUMNS
) -> DataFrame:
    """Parse each document into one row of strings per row index, or one rejected row if it has none.

    ``columns`` maps source column names to output names. Numbers keep their original text, and
    missing values are null. Values are aligned by hashing their indexes within each document's
    row, which avoids a shuffle and runs in time linear in the document size.
    """
    table, indexes = F.col("table"), F.col("indexes")
    non_null_columns = F.filter(F.map_values(table), lambda column: column.isNotNull())
    all_indexes = F.array_distinct(F.flatten(F.transform(non_null_columns, F.map_keys)))

    def align_column(name: str) -> Column:
        index_map = F.map_from_arrays(indexes, indexes)
        aligned = F.map_zip_with(index_map, table[name], lambda index, _, value: value)
        return F.coalesce(F.map_values(aligned), F.array())

    reason = F.when(table.isNull(), "invalid_json").when(
        F.array_size(indexes) == 0, "no_rows"
    )
    zipped = F.arrays_zip(
        indexes, *(align_column(name).alias(alias) for name, alias in columns.items())
    )
    row_index = F.col("row.indexes").try_cast("bigint")
    is_invalid_index = F.col("row").isNotNull() & row_index.isNull()
    return (
        with_parsed_object(
            documents, "table", quote_numbers(F.col("body")), HISTORY_BODY
        )
        .withColumn("indexes", all_indexes)
        .select(
            "document_id",
            "station_id",
            zipped.alias("rows"),
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("body")).alias("content"),
        )
        .withColumn("row", F.explode_outer("rows"))
        .select(
            "document_id",
            row_index.alias("row_index"),
            "station_id",
            *(F.col("row")[alias].alias(alias) for alias in columns.values()),
            F.when(is_invalid_index, "unreadable_index")
            .otherwise(F.col("reason"))
            .alias("reason"),
            F.when(is_invalid_index, F.to_json("row"))
            .otherwise(F.col("content"))
            .alias("content"),
        )
    )


def parse_series(documents: DataFrame, output_column: str) -> DataFrame:
    """Parse single-column documents, ``{row index: value}``, as ``parse_documents`` does."""
    wrapped_body = F.concat(F.lit('{"column":'), "body", F.lit("}"))
    parsed_df = with_parsed_object(documents, "table", F.col("body"), record())
    body = F.when(F.col("table").isNotNull(), wrapped_body).otherwise(F.col("body"))
    return parse_documents(
        parsed_df.withColumn("body", body), {"column": output_column}
    )
