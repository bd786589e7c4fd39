"""Run a batch job, a stream or a predefined plan from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from siltwind import plans
from siltwind.defaults import HISTORY_CUTOFF
from siltwind.jobs import (
    daily_run,
    imports,
    monitoring,
    polling,
    readings,
    samples,
    training,
)
from siltwind.session import build_session
from siltwind.sources.inputs import read_feed, read_table, stream_table
from siltwind.storage.files import MissingInputError, plain_path
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import scratch_scope
from siltwind.storage.tables import Table
from siltwind.streaming import closing, daily, model_input, replies

STREAMS = {
    "readings": ("sensor_payloads", replies.ingest_readings),
    "replies-to-daily": ("sensor_payloads", replies.replies_to_daily),
    "lab-results": ("lab_payloads", replies.ingest_lab_results),
    "daily": ("weather_readings", daily.roll_up_days),
    "closed-days": ("weather_readings", closing.close_days),
}


def find_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The plan with a name such as ``readings.reading_gaps``."""
    registry = {}
    for module_info in iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for func_name, func in getmembers(module, isfunction):
            is_public = func.__module__ == module.__name__ and not func_name.startswith(
                "_"
            )
            if is_public and signature(func).return_annotation is DataFrame:
                registry[f"{module_info.name}.{func_name}"] = func
    if name not in registry:
        raise argparse.ArgumentTypeError(
            f"there is no plan {name}; try {', '.join(registry)}"
        )
    return registry[name]


OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--root": {
        "required": True,
        "type": plain_path,
        "help": "folder that the outputs go under",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "poll up to the day before this one (default: today in UTC)",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": HISTORY_CUTOFF,
        "help": "load history before this day (default: %(default)s)",
    },
    "--files": {"required": True, "help": "folder of column-oriented JSON files"},
    "--every": {"help": 'keep running with this interval, such as "10 minutes"'},
    "--out": {"help": "new Parquet folder for the result, which is otherwise shown"},
    "stream": {"choices": [*STREAMS, "scores", "model-input"]},
    "plan": {"type": find_plan, "help": "such as readings.reading_gaps"},
}


def run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all tables from the raw feeds, then tune, save and evaluate a random forest."""
    daily_run.run_daily(spark, args.data, args.root, args.as_of, args.cutoff).show()


def rebuild_model_input(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the samples and readings tables from the raw feeds and publish the model input."""
    daily_run.rebuild_model_input(spark, args.data, args.root, args.as_of, args.cutoff)


def rebuild_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the readings table from historical and polled data."""
    daily_run.rebuild_weather(spark, args.data, args.root, args.as_of, args.cutoff)


def update_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the readings since each station's last stored day."""
    stations = read_table(spark, args.data, "weather_stations")
    payloads = read_feed(spark, args.data, "sensor_payloads")
    appended = polling.update_weather(
        Lake(spark, args.root), stations, payloads, args.as_of
    )
    print(f"appended {appended.count()} readings")


def refresh_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the daily weather aggregates for days with newly polled readings."""
    stored = read_table(spark, args.data, "weather_readings")
    payloads = read_feed(spark, args.data, "sensor_payloads")
    refreshed = polling.refresh_daily_weather(Lake(spark, args.root), stored, payloads)
    refreshed.groupBy("action").count().show()


def merge_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert late and corrected laboratory results into a copy of the stored samples."""
    lake = Lake(spark, args.root)
    samples.initialize_samples(lake, read_table(spark, args.data, "dust_samples"))
    merged = samples.merge_lab_results(
        lake, read_feed(spark, args.data, "lab_payloads")
    )
    merged.groupBy("action").count().show()


def repair_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the stored readings and overwrite the readings table."""
    stored = read_table(spark, args.data, "weather_readings")
    print(
        f"repaired {readings.repair_readings(Lake(spark, args.root), stored).count()} days"
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune a random forest on the stored training set and save it."""
    lake = Lake(spark, args.root)
    candidates = training.train_model(lake.sets.read(), lake.model_folder)
    candidates.filter("status = 'ok'").drop("fold_accuracy").orderBy("rank").show()


def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the saved model's accuracy on the stored training and test sets."""
    lake = Lake(spark, args.root)
    training.evaluate_model(spark, lake.model_folder, lake.sets.path).show()


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the saved model's prediction for every station and day in the readings table."""
    lake = Lake(spark, args.root)
    lake.daily_scores.replace(
        training.predict_days(lake.readings.read(), lake.model_folder)
    )


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a report comparing the saved model's predictions with samples by station and month."""
    lake = Lake(spark, args.root)
    report = monitoring.monitor_model(spark, lake.model_folder, args.data)
    Table(spark, f"{lake.root}/monitoring", report.schema).replace(report)


def import_model_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the model input and the training and test sets from column-oriented JSON files."""
    imports.import_model_files(Lake(spark, args.root), args.files).groupBy(
        "split"
    ).count().show()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files from an input table, resuming from the last checkpoint."""
    folder = f"{args.root}/streams/{args.stream}"
    if args.stream == "model-input":
        feeds = (
            stream_table(spark, args.data, name)
            for name in ("lab_payloads", "sensor_payloads")
        )
        model_input.join_feeds(*feeds, folder, args.every).finish()
        return
    score_days = partial(
        daily.score_days, model_folder=Lake(spark, args.root).model_folder
    )
    table, start_stream = (STREAMS | {"scores": ("weather_readings", score_days)})[
        args.stream
    ]
    start_stream(
        stream_table(spark, args.data, table), folder=folder, every=args.every
    ).finish()


def plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined plan."""
    result = args.plan(spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


COMMANDS = {
    run_daily: ("--data", "--root", "--as-of", "--cutoff"),
    rebuild_model_input: ("--data", "--root", "--as-of", "--cutoff"),
    rebuild_weather: ("--data", "--root", "--as-of", "--cutoff"),
    update_weather: ("--data", "--root", "--as-of"),
    refresh_daily: ("--data", "--root"),
    merge_results: ("--data", "--root"),
    repair_readings: ("--data", "--root"),
    train: ("--root",),
    evaluate: ("--root",),
    predict: ("--root",),
    monitor: ("--data", "--root"),
    import_model_files: ("--files", "--root"),
    stream: ("stream", "--data", "--root", "--every"),
    plan: ("plan", "--data", "--out"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = argparse.ArgumentParser(prog="siltwind", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("siltwind").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except MissingInputError as error:
        parser.exit(1, f"siltwind: {error}\n")
