"""Shared Spark session and test data fixtures."""

import math
import random

import pyarrow.parquet as pq
import pytest

from siltwind.schemas import DOUBLE, INPUT_TABLES
from siltwind.session import build_session
from siltwind.storage.lake import Lake
from tests.support import get_data_folder, land_file

NON_NULL_COLUMNS = {
    "station_id",
    "matriz",
    "parametro",
    "page",
    "fetched_at",
    "arrived_at",
    "start_ts",
    "end_ts",
    "model_archive.fecha",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone far from UTC, since results must not depend on the zone."""
    folder = tmp_path_factory.mktemp("session")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_data():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def troubled_data(tmp_path_factory, small_data):
    """Copy the small dataset, injecting nulls, NaN, infinity and duplicates (a third of rows)."""
    folder = tmp_path_factory.mktemp("troubled")
    shuffle_rng = random.Random(1)
    for name, schema in INPUT_TABLES.items():
        rows, key_col = (
            pq.read_table(f"{small_data}/{name}.parquet").to_pylist(),
            schema.names[0],
        )
        if name != "weather_stations":
            max_key, source_row = (
                max(row[key_col] for row in rows),
                rows[len(rows) // 2],
            )
            rows += [
                source_row | {key_col: max_key + offset}
                for offset in range(1, len(rows) // 2)
            ]
        for row in rows:
            row_rng = random.Random(row[key_col])
            for field in schema.fields[1:]:
                required = NON_NULL_COLUMNS & {field.name, f"{name}.{field.name}"}
                if not required and row_rng.random() < 0.03:
                    bad_values = (
                        [None, math.nan, math.inf]
                        if field.dataType == DOUBLE
                        else [None]
                    )
                    row[field.name] = row_rng.choice(
                        bad_values[:2] if field.name == "valor" else bad_values
                    )
        shuffle_rng.shuffle(rows)
        land_file(folder, name, rows[::2])
        land_file(folder, name, rows[1::2])
    return str(folder)
