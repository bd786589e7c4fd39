"""Data lake layout for all batch job outputs under a single root."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from siltwind import schemas
from siltwind.storage.batches import (
    PARTITION_BY_MONTH,
    PARTITION_BY_SAMPLE_ID,
    BatchTable,
    KeyedTable,
)
from siltwind.storage.files import plain_path
from siltwind.storage.scratch import new_scratch_path
from siltwind.storage.tables import ReadingsTable, Table


def sample_keyed_table(
    spark: SparkSession, path: str, schema: StructType
) -> KeyedTable:
    """Return a table keyed by sample id."""
    return KeyedTable(spark, path, schema, ("sample_id",), PARTITION_BY_SAMPLE_ID)


def station_day_keyed_table(
    spark: SparkSession, path: str, schema: StructType
) -> KeyedTable:
    """Return a table keyed by station and day."""
    return KeyedTable(spark, path, schema, schemas.STATION_DAY_KEYS, PARTITION_BY_MONTH)


class Lake:
    """The tables under one root URI. Within the root, jobs write only to these subdirectories."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = plain_path(root).rstrip("/")

        self.raw_lab_pages = Table(
            spark, f"{root}/raw/lab_pages", schemas.LANDED_LAB_PAGES
        )
        self.raw_station_replies = BatchTable(
            spark,
            f"{root}/raw/station_replies",
            schemas.INPUT_TABLES["sensor_payloads"],
        )

        self.samples = Table(spark, f"{root}/tables/samples", schemas.SAMPLES)
        self.readings = ReadingsTable(
            spark, f"{root}/tables/readings", schemas.READINGS
        )
        self.polled_readings = ReadingsTable(
            spark, f"{root}/tables/polled_readings", schemas.READINGS
        )
        self.late_readings = ReadingsTable(
            spark, f"{root}/tables/late_readings", schemas.READINGS
        )
        self.removed_readings = Table(
            spark, f"{root}/tables/removed_readings", schemas.READINGS
        )
        self.merged_samples = sample_keyed_table(
            spark, f"{root}/tables/merged_samples", schemas.DELIVERED_RESULTS
        )
        self.daily_weather = station_day_keyed_table(
            spark, f"{root}/tables/daily_weather", schemas.DAILY_WEATHER
        )

        self.samples_snapshot = Table(
            spark, f"{root}/processed/samples", schemas.SAMPLES, "json"
        )
        self.history_snapshot = Table(
            spark, f"{root}/processed/history", schemas.READINGS, "json"
        )

        self.model_input = Table(
            spark, f"{root}/model_input", schemas.MODEL_INPUT, "json"
        )
        self.sets = Table(
            spark, f"{root}/sets", schemas.SPLIT_SETS, partition_by=("split",)
        )
        self.model_folder = f"{root}/model"
        self.evaluation = Table(spark, f"{root}/evaluation", schemas.EVALUATION, "json")
        self.daily_scores = Table(spark, f"{root}/daily_scores", schemas.DAILY_SCORES)
        self.progress_folder = f"{root}/progress"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def last_times(self) -> BatchTable:
        """Per-station high-water marks, stored inside the readings so a new version resets them."""
        return BatchTable(
            self.spark, f"{self.readings.folder()}/_last_times", schemas.LAST_TIMES
        )

    def quarantine(self, feed: str) -> Table:
        """Return the table of a feed's rejected records and their rejection reasons."""
        return Table(self.spark, f"{self.root}/quarantine/{feed}", schemas.REJECTS)
