"""Tests for table storage, batch writes, scratch space and resumable runs."""

import json
from datetime import date, datetime
from pathlib import Path
from threading import Event
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from siltwind.schemas import BIGINT, DATE, TIMESTAMP, record
from siltwind.session import run_concurrently
from siltwind.sources.database import Database
from siltwind.storage.batches import KeyedTable
from siltwind.storage.files import SUCCESS_MARKER_CONFIG_KEY, MissingInputError, exists
from siltwind.storage.lake import Lake
from siltwind.storage.progress import resumable_run
from siltwind.storage.scratch import materialize, scratch_scope, shared_folder
from siltwind.storage.tables import ReadingsTable, Table, create_small_dataframe
from tests.support import values

COUNTS_SCHEMA = record(key=BIGINT, n=BIGINT)


def make_counts_df(spark, counts):
    return create_small_dataframe(
        spark, [{"key": key, "n": n} for key, n in counts.items()], COUNTS_SCHEMA
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_table_writes_resolve_columns_by_name(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(make_counts_df(spark, {9: 9}))
    table.replace(make_counts_df(spark, {1: 10}))
    table.append(spark.sql("SELECT 20 AS n, 'extra' AS note, 2 AS key"))
    assert values(table.read()) == [(1, 10), (2, 20)]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    failing_df = spark.range(3).selectExpr("id AS key", "6 DIV (2 - id) AS n")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(make_counts_df(spark, {1: 10}))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert values(table.read()) == [(1, 10)]
    assert values(table.replace(table.read().withColumn("n", F.lit(11)))) == [(1, 11)]


def test_json_tables_write_iso_dates_and_second_precision_timestamps(spark, tmp_path):
    schema = record(day=DATE, time=TIMESTAMP, n=BIGINT)
    row = {"day": date(2022, 1, 5), "time": datetime(2022, 1, 5, 13, 30)}
    Table(spark, str(tmp_path / "table"), schema, "json").replace(
        create_small_dataframe(spark, [row], schema)
    )
    text = "".join(path.read_text() for path in (tmp_path / "table").glob("*/*.json"))
    assert json.loads(text) == {
        "day": "2022-01-05",
        "time": "2022-01-05T13:30:00",
        "n": None,
    }


def test_read_near_returns_readings_around_requested_dates(spark, tmp_path):
    schema = record(n=BIGINT, date_time=TIMESTAMP)
    timestamps = [
        None,
        datetime(2008, 1, 1),
        datetime(2021, 12, 31),
        datetime(2022, 1, 1, 23, 59),
    ]
    rows = [{"date_time": ts} for ts in [*timestamps, datetime(2022, 1, 2)]]
    table = ReadingsTable(spark, str(tmp_path / "table"), schema)
    assert table.replace(create_small_dataframe(spark, rows, schema)).count() == 5
    filtered_df = table.read_near([date(2021, 12, 31), date(2022, 1, 1)])
    assert values(filtered_df, "date_time") == [(ts,) for ts in timestamps[2:]]


def test_readings_table_writes_one_file_per_month_regardless_of_task_count(
    spark, tmp_path
):
    time_expr = (
        "TIMESTAMP_NTZ '2021-11-01 00:00:00' + make_dt_interval(id % 120) AS date_time"
    )
    readings_df = spark.range(0, 4_000, 1, 16).selectExpr("id AS n", time_expr)
    table = ReadingsTable(spark, str(tmp_path / "table"), readings_df.schema)
    assert len(table.replace(readings_df).inputFiles()) == 4
    for file in Path(table.folder()).glob("*/month=12/*.parquet"):
        # Corrupt the file so the read fails unless this partition is pruned.
        file.write_bytes(b"not Parquet")
    dates_df = table.read_near([date(2021, 11, 2), date(2022, 2, 2)]).select(
        F.to_date("date_time")
    )
    assert dates_df.distinct().count() == 2


def test_merge_preserves_totals_across_compactions_and_replays(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        COUNTS_SCHEMA,
        ("key",),
        "key DIV 10",
        most_layers=2,
    )
    assert values(table.read()) == []
    expected = {}
    changes = [{1: 1, 20: 1}, {20: 2, 3: 1}, {}, {3: 4}, {1: 8}, {1: 1, 4: 1}]
    for batch_id, change in enumerate(changes):
        upserted = {key: expected.get(key, 0) + n for key, n in change.items()}
        for _ in range(2):
            assert (
                dict(
                    values(table.merge(batch_id, make_counts_df(spark, change), add_up))
                )
                == upserted
            )
        expected |= upserted
        assert values(table.read()) == sorted(expected.items())
    scanned_partitions = {
        "/".join(Path(file).parts[-4:-2]) for file in table.read().inputFiles()
    }
    assert scanned_partitions == {"batch=5/part=0", "batch=0/part=2", "batch=1/part=2"}


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ("key",), "key DIV 10")
    table.write(0, make_counts_df(spark, {0: 1, 10: 1, 20: 1, 21: 1}))
    (unaffected_file,) = tmp_path.glob("*/part=1/*/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file so any read of this partition fails.
    unaffected_file.write_bytes(b"not Parquet")
    for batch_id in range(1, 34):
        table.write(batch_id, make_counts_df(spark, {20: batch_id}))
    table.merge(34, make_counts_df(spark, {0: 1, 20: 1}), add_up)
    unaffected_file.write_bytes(original_bytes)
    assert list(tmp_path.glob("*/part=1/*/*.parquet")) == [unaffected_file]
    assert values(table.read()) == [(0, 2), (10, 1), (20, 34), (21, 1)]
    assert len(table.read().inputFiles()) <= 3 + table.most_layers


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), COUNTS_SCHEMA, ("key",), "key DIV 10"
    )
    table.write(0, make_counts_df(spark, {1: 1, 2: 1}))
    with pytest.raises(PySparkException):
        table.write(1, spark.range(3).selectExpr("id AS key", "6 DIV (2 - id) AS n"))
    no_marker_writer = (
        make_counts_df(spark, {1: 99})
        .write.mode("append")
        .option(SUCCESS_MARKER_CONFIG_KEY, "false")
    )
    no_marker_writer.parquet(f"{table.path}/batch=1/part=0/whole=1")
    assert values(table.read()) == [(1, 1), (2, 1)]
    table.write(table.next_batch(), make_counts_df(spark, {2: 5}))
    assert values(table.read()) == [(1, 1), (2, 5)]


def test_lake_rejects_root_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="output path"):
        Lake(spark, str(tmp_path / "lake[1]"))


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        (file,) = materialize(outer_df.coalesce(1), "inner").inputFiles()
        assert exists(spark, file)
    assert not exists(spark, file)
    assert outer_df.count() == 3


def make_unconfigured_session(master):
    session = MagicMock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_unconfigured_session("local[4]")
    checkpoint_dir = shared_folder(session)
    assert Path(checkpoint_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("needs_sharing", [shared_folder, Database.from_session])
def test_cluster_session_requires_shared_storage(master, needs_sharing):
    with pytest.raises(RuntimeError, match="all executors"):
        needs_sharing(make_unconfigured_session(master))


def test_run_resumes_only_after_failure_with_same_arguments(spark, tmp_path):
    def run_pipeline(argument, should_fail=False):
        events = []
        try:
            with resumable_run(spark, str(tmp_path), argument) as run_stage:
                run_stage("first", lambda: events.append("first"))
                run_stage(
                    "second", lambda: 1 / 0 if should_fail else events.append("second")
                )
                run_stage("third", lambda: events.append("third"))
        except ZeroDivisionError:
            events.append("stop")
        return events

    assert run_pipeline("monday", should_fail=True) == ["first", "stop"]
    assert run_pipeline("monday") == ["second", "third"]
    assert run_pipeline("monday", should_fail=True) == ["first", "stop"]
    assert run_pipeline("tuesday") == ["first", "second", "third"]
    (tmp_path / "run.json").write_text("")
    assert run_pipeline("tuesday") == ["first", "second", "third"]


def test_no_stage_starts_after_concurrent_stage_fails(spark, tmp_path):
    failure_event, started_stages = Event(), []

    def run_failing_stage(run_stage):
        try:
            run_stage("broken", lambda: 1 / 0)
        finally:
            failure_event.set()

    def run_after_failure(run_stage):
        failure_event.wait()
        run_stage("later", lambda: started_stages.append("later"))

    with pytest.raises(ZeroDivisionError), resumable_run(
        spark, str(tmp_path)
    ) as run_stage:
        run_concurrently(
            spark,
            [
                lambda: run_after_failure(run_stage),
                lambda: run_failing_stage(run_stage),
            ],
        )
    assert started_stages == []
