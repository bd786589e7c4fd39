"""Read input tables and raw feeds with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.operators.partitioning import spread
from siltwind.schemas import INPUT_TABLES
from siltwind.storage import files


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, ``<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``MissingInputError`` if it does not exist."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"{name} table")
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw payloads, partitioned so that parsing runs on all cores."""
    return spread(read_table(spark, data_dir, name))


def read_feed_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a directory with one file per response or download into the feed's schema.

    A file's id is its name without the extension if that is numeric, otherwise a hash of its path.
    Other columns come from ``column=value`` partition directories, as in
    ``station_id=7/1001.json``, and are null if missing from the path.
    """
    files.require_path(spark, folder, f"{name} folder")
    raw_df = spark.read.text(folder, wholetext=True)
    schema = INPUT_TABLES[name]
    stem = F.regexp_extract("_metadata.file_name", r"^(\d+)(\.[^.]*)?$", 1)
    column_exprs = {
        column: F.col(column).cast("string") for column in raw_df.columns
    } | {
        schema.names[0]: F.coalesce(
            stem.try_cast("bigint"), F.xxhash64("_metadata.file_path")
        ),
        "body": F.col("value"),
    }
    return raw_df.select(
        *(
            column_exprs.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a stream that processes each new file once."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"{name} table")
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
