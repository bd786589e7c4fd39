"""The daily pipeline from raw feeds to an evaluated model, plus two partial rebuilds.

Stages exchange data through the lake, and the laboratory and weather stages run concurrently. A
failed stage aborts the run; rerunning with the same arguments skips the completed stages.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwind.defaults import HISTORY_CUTOFF, PM10_LIMIT
from siltwind.functions.labels import has_all_measures
from siltwind.jobs.history import clean_history
from siltwind.jobs.model_input import publish_model_input, store_sets
from siltwind.jobs.polling import update_weather
from siltwind.jobs.samples import clean_landed_samples, clean_samples, land_lab_replies
from siltwind.jobs.training import evaluate_model, train_model
from siltwind.ml.datasets import report_incomplete, with_label
from siltwind.ml.models import load_model_metadata
from siltwind.ml.search import ForestGrid
from siltwind.session import run_concurrently
from siltwind.sources.inputs import read_feed, read_table
from siltwind.sources.services import LabRequest, LabSource
from siltwind.storage.lake import Lake
from siltwind.storage.progress import Stage, resumable_run


def rebuild_weather(
    spark: SparkSession,
    data_dir: str,
    root: str,
    as_of: date,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Rebuild and return the readings table from history and polled days before ``as_of``."""
    lake = Lake(spark, root)
    with resumable_run(
        spark, lake.progress_folder, "weather", data_dir, as_of, cutoff
    ) as stage:
        _run_weather_stages(stage, lake, data_dir, as_of, cutoff)
    return lake.readings.read()


def rebuild_model_input(
    spark: SparkSession,
    data_dir: str,
    root: str,
    as_of: date,
    cutoff: date = HISTORY_CUTOFF,
    threshold: float = PM10_LIMIT,
) -> DataFrame:
    """Rebuild samples and readings, publish the model input and return it with labels."""
    lake = Lake(spark, root)
    with resumable_run(
        spark, lake.progress_folder, "input", data_dir, as_of, cutoff
    ) as stage:
        _run_input_stages(stage, lake, data_dir, as_of, cutoff)
    return with_label(lake.model_input.read(), threshold)


def run_daily(
    spark: SparkSession,
    data_dir: str,
    root: str,
    as_of: date,
    cutoff: date = HISTORY_CUTOFF,
    threshold: float = PM10_LIMIT,
    grid: ForestGrid = ForestGrid(),
    n_folds: int = 10,
    lab_source: LabSource | None = None,
    request: LabRequest = LabRequest(),
) -> DataFrame:
    """Rebuild every table, tune and save a random forest, and return its train and test accuracy.

    If ``lab_source`` is given, samples are built from its landed responses to ``request``, and
    ``data_dir`` does not need to contain laboratory payloads.
    """
    lake = Lake(spark, root)

    def split_train_test() -> None:
        model_input = lake.model_input.read()
        report_incomplete(model_input, "samples")
        store_sets(lake, model_input.filter(has_all_measures()), threshold)

    run_args = (
        data_dir,
        as_of,
        cutoff,
        threshold,
        grid,
        n_folds,
        lab_source and request,
    )
    with resumable_run(spark, lake.progress_folder, "daily", *run_args) as stage:
        _run_input_stages(stage, lake, data_dir, as_of, cutoff, lab_source, request)
        stage("sets", split_train_test)
        stage(
            "model",
            lambda: train_model(lake.sets.read(), lake.model_folder, grid, n_folds),
        )
        scores = evaluate_model(spark, lake.model_folder, lake.sets.path)
        metadata = load_model_metadata(spark, lake.model_folder)
        best_params = {
            name: F.lit(metadata[name]) for name in ("max_depth", "max_features")
        }
        return lake.evaluation.replace(scores.withColumns(best_params))


def _run_weather_stages(
    stage: Stage, lake: Lake, data_dir: str, as_of: date, cutoff: date
) -> None:
    def load_history() -> None:
        clean_history(
            lake, read_feed(lake.spark, data_dir, "history_documents"), cutoff
        )

    def poll_stations() -> None:
        stations = read_table(lake.spark, data_dir, "weather_stations")
        update_weather(
            lake, stations, read_feed(lake.spark, data_dir, "sensor_payloads"), as_of
        )

    stage("history", load_history)
    stage("poll", poll_stations)


def _run_input_stages(
    stage: Stage,
    lake: Lake,
    data_dir: str,
    as_of: date,
    cutoff: date,
    lab_source: LabSource | None = None,
    request: LabRequest = LabRequest(),
) -> None:
    def run_lab_stages() -> None:
        codes = request.matrix, request.parameter
        if lab_source:
            stage("land", lambda: land_lab_replies(lake, lab_source(request), *codes))
            stage("samples", lambda: clean_landed_samples(lake))
        else:
            payloads = read_feed(lake.spark, data_dir, "lab_payloads")
            stage("land", lambda: land_lab_replies(lake, payloads, *codes))
            stage("samples", lambda: clean_samples(lake, payloads, *codes))

    run_weather_stages = partial(
        _run_weather_stages, stage, lake, data_dir, as_of, cutoff
    )
    run_concurrently(lake.spark, [run_lab_stages, run_weather_stages])
    stage(
        "join",
        lambda: publish_model_input(lake, lake.samples.read(), lake.readings.read()),
    )
