"""Shared test helpers for building DataFrames, querying data folders and comparing tables."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from siltwind.schemas import INPUT_TABLES
from siltwind.storage.tables import create_small_dataframe


def get_data_folder(scale_factor: str) -> str:
    """Return the input data folder for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_input_table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build an input table from dictionaries, filling missing fields with null."""
    return create_small_dataframe(spark, list(rows), INPUT_TABLES[table_name])


def generate_labelled_samples(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate synthetic labelled samples where gusts raise dust risk and humidity lowers it."""
    return spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS sample_id",
        "pmod(hash(id, 1), 900) / 30 AS temp_out",
        "double(pmod(hash(id, 2), 80)) AS hum_out",
        "greatest(pmod(hash(id, 3), 200) - 140, 0) / 10 AS rainfall_mm",
        "double(pmod(hash(id, 4), 12)) AS wind_speed_avg",
        "double(pmod(hash(id, 5), 100)) AS wind_speed_hi",
        "int(wind_speed_hi - hum_out / 2 + pmod(hash(id, 6), 60) > 80) AS label",
    )


def land_file(
    folder: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to an input table, with a later mtime than the previous files."""
    table_folder = folder / f"{table_name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_folder.iterdir()))
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(INPUT_TABLES[table_name])
        )
    path = table_folder / f"part-{part_number}.parquet"
    pq.write_table(rows, path)
    os.utime(path, (1_700_000_000 + part_number,) * 2)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_duckdb_query(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in the folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point noise."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, expected.schema.names
    assert actual.schema.types == expected.schema.types, expected.schema
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Run the action and return the given Spark metric for each of its stages."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = (stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id))
    return [
        getattr(jvm_context.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in tracked_ids
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=_exact_fields_sort_key,
    )


def _sort_key(row: Sequence) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _exact_fields_sort_key(row: Sequence) -> tuple:
    exact_fields = [None if isinstance(value, float) else value for value in row]
    return _sort_key(exact_fields), _sort_key(row)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
