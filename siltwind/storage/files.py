"""Path utilities and small text file I/O for any Hadoop-compatible file system."""

from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
GLOB_CHARACTERS = "*?[]{}"


class MissingInputError(FileNotFoundError):
    """Raised when a required table, directory or model does not exist."""


def plain_path(path: str) -> str:
    """Return the path, rejecting glob characters, which Spark writes literally but expands on read."""
    if set(path) & set(GLOB_CHARACTERS):
        raise ValueError(f"an output path may hold none of {GLOB_CHARACTERS}: {path}")
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` describing the expected input if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"no {description} at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = locate(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_partition_numbers(
    spark: SparkSession, path: str, name: str, finished: bool
) -> list[int]:
    """Return the sorted numbers of ``name=N`` subdirectories, only committed ones if ``finished``."""
    marker = f"/{SUCCESS_MARKER}" if finished else ""
    matches = glob_paths(spark, f"{path}/{name}=*{marker}")
    return sorted(
        int(match.removesuffix(marker).rpartition("=")[2]) for match in matches
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent directory if needed."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path to its Hadoop ``FileSystem`` and ``Path`` objects."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
