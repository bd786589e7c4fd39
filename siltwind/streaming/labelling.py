"""Build labelled training rows from a stream of laboratory results."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import PM10_LIMIT
from siltwind.functions.labels import exceedance_label
from siltwind.operators.daily import distinct_days, with_weather
from siltwind.operators.samples import filter_measured
from siltwind.schemas import BIGINT, DAILY_MEASURES, DATE, INT, SAMPLES, record
from siltwind.storage.batches import BatchTable
from siltwind.storage.scratch import materialize
from siltwind.streaming.runs import StreamRun, start

LABELLED_SAMPLES_SCHEMA = record(
    sample_id=BIGINT, station_id=BIGINT, fecha=DATE, **DAILY_MEASURES, label=INT
)


def label_samples(
    samples: DataFrame,
    read_daily: Callable[[], DataFrame],
    folder: str,
    every: str | None = None,
    threshold: float = PM10_LIMIT,
) -> StreamRun:
    """Join each incoming measured sample to its daily weather, label it and append it.

    Results lag their weather by weeks, so the stream is stateless: each batch looks up the weather
    in the daily table returned by ``read_daily``. Outputs: ``labelled`` and ``without_weather``.
    """
    spark = samples.sparkSession
    labelled_table = BatchTable(spark, f"{folder}/labelled", LABELLED_SAMPLES_SCHEMA)
    unmatched_table = BatchTable(spark, f"{folder}/without_weather", SAMPLES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = read_daily().filter(
            F.col("fecha").isin(distinct_days(batch_df, "fecha"))
        )
        joined_df = with_weather(batch_df, daily_df, "left")
        joined_df = materialize(
            joined_df.withColumn("label", exceedance_label(threshold)), "labelled"
        )
        has_weather = F.col("n_readings").isNotNull()
        labelled_table.write(batch_id, joined_df.filter(has_weather))
        unmatched_table.write(batch_id, joined_df.filter(~has_weather))

    outputs = {"labelled": labelled_table.read, "without_weather": unmatched_table.read}
    return start(filter_measured(samples), process_batch, folder, every, **outputs)
