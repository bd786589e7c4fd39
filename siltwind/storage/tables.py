"""Typed output tables stored as Parquet or JSON Lines, with replace and append writes."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltwind.functions.times import in_monthly_date_ranges
from siltwind.schemas import INT, record
from siltwind.storage import files, versions

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "dateFormat": "yyyy-MM-dd",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
        "ignoreNullFields": "false",
    },
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    return df.select(*schema.names).to(schema)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as one per search candidate. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Table:
    """A versioned, file-based table with a declared schema. Writes resolve columns by name."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(
            files.list_partition_numbers(
                self.spark, self.path, "version", finished=True
            )
        )

    def folder(self) -> str:
        """Return the current version's path, raising ``MissingInputError`` if there is none."""
        return versions.get_latest_version_path(self.spark, self.path, "table")

    def read(self) -> DataFrame:
        """Read the table, raising ``MissingInputError`` if it does not exist."""
        return self._scan(self.schema).select(*self.schema.names)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.read() if self.exists() else no_rows(self.spark, self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table with ``df`` and read it back. A failed write leaves it unchanged."""
        self._writer(df).mode("errorifexists").save(
            versions.get_next_version_path(self.spark, self.path)
        )
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows to the current version, creating the table if needed."""
        version_path = (
            self.folder()
            if self.exists()
            else versions.get_next_version_path(self.spark, self.path)
        )
        self._writer(df).mode("append").save(version_path)

    def _scan(self, schema: StructType) -> DataFrame:
        options = FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(self.folder(), self.file_format, schema, **options)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {
            files.SUCCESS_MARKER_CONFIG_KEY: "true",
            **FORMAT_OPTIONS[self.file_format],
        }
        writer = self._arrange(df).write.format(self.file_format)
        return writer.options(**options).partitionBy(*self.partition_by)


@dataclass(frozen=True)
class ReadingsTable(Table):
    """Readings partitioned by month and sorted by time, so short date ranges are cheap to read.

    The file count depends on the number and size of the months, not on the number of write tasks.
    With ``in_time_order``, the input is already clustered by month, so the shuffle is skipped.
    """

    partition_by: tuple[str, ...] = ("year", "month")
    in_time_order: bool = False

    def read_near(self, days: Collection[date]) -> DataFrame:
        """Read the rows from the earliest through the latest of ``days`` within each month."""
        months = {100 * day.year + day.month for day in days}
        return (
            self._scan(record(*self.schema, year=INT, month=INT))
            .where((100 * F.col("year") + F.col("month")).isin(months))
            .where(in_monthly_date_ranges(F.col("date_time"), days))
            .drop(*self.partition_by)
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        partition_columns = {"year": F.year("date_time"), "month": F.month("date_time")}
        output_df = super()._arrange(df).withColumns(partition_columns)
        if not self.in_time_order:
            output_df = output_df.hint("rebalance", *partition_columns)
        return output_df.sortWithinPartitions(*partition_columns, "date_time")
