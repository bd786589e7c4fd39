"""CLI tests covering the initial load, incremental updates and daily predictions."""

import pytest

from siltwind.cli import main
from siltwind.ml.datasets import examples
from siltwind.ml.models import fit_tree, save_model
from siltwind.plans import laboratory_sql, polling_sql, readings_sql
from siltwind.plans.shared_sql import daily_weather
from siltwind.schemas import DELIVERY_FIELDS
from siltwind.sources.inputs import read_table
from tests.support import assert_tables_equal, run_duckdb_query


def test_load_update_and_predict(spark, small_data, lake, capsys):
    path_args = ["--data", small_data, "--root", lake.root]
    main(["rebuild-weather", *path_args, "--as-of", "2008-01-01"])
    for _ in range(2):
        main(["update-weather", *path_args, "--as-of", "2022-11-18"])
    assert capsys.readouterr().out.endswith("appended 0 readings\n")

    model = fit_tree(examples(read_table(spark, small_data, "model_archive")))
    save_model(spark, model, lake.model_folder)
    main(["predict", "--root", lake.root])
    expected_days = run_duckdb_query(
        daily_weather(polling_sql.REBUILT_READINGS), small_data
    )
    scores_df = lake.daily_scores.read().drop("probability", "prediction")
    assert_tables_equal(scores_df, expected_days.drop_columns("n_readings"))


def test_maintenance_commands_share_one_lake(spark, small_data, lake, capsys):
    for command in ("merge-results", "refresh-daily", "repair-readings"):
        main([command, "--data", small_data, "--root", lake.root])
    expected_samples = run_duckdb_query(laboratory_sql.MERGED_SAMPLES, small_data)
    assert_tables_equal(
        lake.merged_samples.read().drop(*DELIVERY_FIELDS),
        expected_samples.drop_columns("action"),
    )
    expected_days = run_duckdb_query(polling_sql.REFRESHED_DAYS, small_data)
    assert_tables_equal(
        lake.daily_weather.read_last_batch(),
        expected_days.drop_columns(["action", "n_new"]),
    )
    n_repaired = len(run_duckdb_query(readings_sql.DOUBLE_LOADS, small_data))
    assert capsys.readouterr().out.endswith(f"repaired {n_repaired} days\n")


def test_plan_and_stream_commands_write_to_given_paths(spark, small_data, tmp_path):
    main(
        [
            "plan",
            "readings.daily_weather",
            "--data",
            small_data,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    main(["stream", "daily", "--data", small_data, "--root", str(tmp_path)])
    expected = run_duckdb_query(readings_sql.DAILY_WEATHER, small_data)
    for folder in ("out", "streams/daily/daily"):
        output_df = spark.read.parquet(str(tmp_path / folder))
        assert_tables_equal(output_df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("plan", "complaint"),
    [
        ("readings", "there is no plan"),
        ("readings.rainbows", "readings.reading_gaps"),
        ("readings.reading_gaps", "no weather_readings"),
    ],
)
def test_unknown_plan_or_missing_input_exits_with_error_message(
    spark, tmp_path, capsys, plan, complaint
):
    with pytest.raises(SystemExit):
        main(["plan", plan, "--data", str(tmp_path)])
    assert complaint in capsys.readouterr().err
