"""Aggregate streams of typed readings into daily weather and daily exceedance estimates.

A reading that arrives weeks late still updates its day. Daily sums and counts are therefore kept in
a durable table rather than in Spark's state store, where they could never be evicted.
"""

from pyspark.sql import DataFrame

from siltwind.ml.models import load_model, predict
from siltwind.operators.daily import add_daily_totals, daily_totals
from siltwind.schemas import DAILY_SCORES, DAILY_TOTALS
from siltwind.storage.lake import station_day_keyed_table
from siltwind.streaming.runs import StreamRun, start


def roll_up_days(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamRun:
    """Merge each micro-batch of readings into the daily aggregates. Output: ``daily``."""
    daily_table = station_day_keyed_table(
        readings.sparkSession, f"{folder}/daily", DAILY_TOTALS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_table.merge(batch_id, daily_totals(batch_df), add_daily_totals)

    return start(readings, process_batch, folder, every, daily=daily_table.read)


def score_days(
    readings: DataFrame, model_folder: str, folder: str, every: str | None = None
) -> StreamRun:
    """Rescore the days each batch updates with a saved model. Outputs: ``scores`` and ``daily``."""
    spark = readings.sparkSession
    model = load_model(spark, model_folder)
    daily_table = station_day_keyed_table(spark, f"{folder}/daily", DAILY_TOTALS)
    scores_table = station_day_keyed_table(spark, f"{folder}/scores", DAILY_SCORES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = daily_table.merge(
            batch_id, daily_totals(batch_df), add_daily_totals
        )
        scores_table.write(batch_id, predict(model, updated_df))

    return start(
        readings,
        process_batch,
        folder,
        every,
        scores=scores_table.read,
        daily=daily_table.read,
    )
