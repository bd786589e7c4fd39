"""Join the raw laboratory and station streams into the labelled model input.

Either side of the join may arrive arbitrarily late and be corrected afterwards. No watermark could
bound the state of a stream-stream join, so both sides are persisted as tables, and each micro-batch
recomputes only the samples whose result or daily weather it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import PM10_LIMIT
from siltwind.ml.datasets import with_label
from siltwind.operators.daily import with_weather
from siltwind.schemas import (
    BIGINT,
    BOOLEAN,
    DAILY_WEATHER,
    DATE,
    DOUBLE,
    INT,
    SAMPLES,
    STATION_DAY_KEYS,
    STRING,
    record,
)
from siltwind.sources.lab_replies import filter_replies
from siltwind.storage.batches import PARTITION_BY_MONTH, KeyedTable
from siltwind.storage.lake import sample_keyed_table
from siltwind.storage.scratch import materialize
from siltwind.streaming.replies import LabFeedTables, StationFeedTables
from siltwind.streaming.runs import StreamRun, start

SAMPLE_DAYS_SCHEMA = record(station_id=BIGINT, fecha=DATE, sample_id=BIGINT)

# ``present`` is false for rows that have no matching weather yet or have been retracted.
JOINED_SCHEMA = record(
    SAMPLES["sample_id"],
    *DAILY_WEATHER,
    valor=DOUBLE,
    sitio=STRING,
    label=INT,
    present=BOOLEAN,
)


def join_feeds(
    lab_replies: DataFrame,
    station_replies: DataFrame,
    folder: str,
    every: str | None = None,
    threshold: float = PM10_LIMIT,
) -> StreamRun:
    """Maintain one labelled row per measured PM10 sample that has weather for its station-day.

    Outputs: ``model_input``, ``lab_quarantine`` and ``station_quarantine``.
    """
    spark = lab_replies.sparkSession
    lab_tables = LabFeedTables(spark, folder, "lab_quarantine")
    station_tables = StationFeedTables(spark, folder, "station_quarantine")
    joined_table = sample_keyed_table(spark, f"{folder}/joined", JOINED_SCHEMA)
    # Index samples by station-day to avoid a full scan of the results. A stale entry left by a
    # correction only causes its sample to be recomputed unnecessarily.
    sample_index = KeyedTable(
        spark,
        f"{folder}/sample_days",
        SAMPLE_DAYS_SCHEMA,
        (*SAMPLE_DAYS_SCHEMA.names,),
        PARTITION_BY_MONTH,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_lab_reply = F.col("matriz").isNotNull()
        results_df = lab_tables.merge_results(
            batch_df.filter(is_lab_reply).select(lab_replies.columns), batch_id
        )
        daily_df = station_tables.merge_days(
            batch_df.filter(~is_lab_reply).select(station_replies.columns), batch_id
        )
        sample_index.write(batch_id, results_df.dropna(subset=STATION_DAY_KEYS))

        index_matches_df = sample_index.read_near(daily_df).join(
            daily_df, list(STATION_DAY_KEYS), "left_semi"
        )
        affected_ids_df = materialize(
            results_df.select("sample_id").union(index_matches_df.select("sample_id")),
            "ids",
        )
        samples_df = lab_tables.results.read_near(affected_ids_df).join(
            affected_ids_df, "sample_id", "left_semi"
        )
        samples_df = materialize(samples_df, "samples")
        labelled_df = with_label(
            with_weather(
                samples_df, station_tables.daily.read_near(samples_df), "left"
            ),
            threshold,
        )
        is_present = ~F.col("limite_deteccion") & F.col("n_readings").isNotNull()
        joined_table.write(batch_id, labelled_df.withColumn("present", is_present))

    outputs = {
        "model_input": lambda: joined_table.read().filter("present").drop("present"),
        "lab_quarantine": lab_tables.quarantine.read,
        "station_quarantine": station_tables.quarantine.read,
    }
    combined_df = filter_replies(lab_replies).unionByName(
        station_replies, allowMissingColumns=True
    )
    return start(combined_df, process_batch, folder, every, **outputs)
