"""Parse station service responses: JSON objects whose first sensor holds the outdoor readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.functions.json_text import with_parsed_object
from siltwind.functions.times import epoch_to_timestamp
from siltwind.schemas import MEASURES, SENSOR_BODY

ORIGIN = ("payload_id", "position")


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate identical responses, counting their occurrences in ``n_deliveries``."""
    return replies.groupBy(*replies.columns).agg(F.count("*").alias("n_deliveries"))


def parse_readings(replies: DataFrame) -> DataFrame:
    """Explode the first sensor's data into one row per reading.

    Rows keep all response columns except ``body``, and add ``position``, ``date_time`` in UTC and
    the five raw measures. A response without readings yields one row with a null position,
    rejected as ``invalid_json``, ``no_sensors`` or ``no_data``. A reading without an integer ``ts``
    is rejected as ``no_time``.
    """
    reply, element = F.col("reply"), F.col("element")
    data = F.get(reply["sensors"], 0)["data"]
    reason = (
        F.when(F.array_size(data) > 0, None)
        .when(F.array_size(reply["sensors"]) > 0, "no_data")
        .when(reply.isNotNull(), "no_sensors")
        .otherwise("invalid_json")
    )
    date_time = epoch_to_timestamp(element["ts"])
    is_missing_time = F.col("position").isNotNull() & date_time.isNull()
    passthrough_columns = [name for name in replies.columns if name != "body"]
    return (
        with_parsed_object(replies, "reply", F.col("body"), SENSOR_BODY)
        .select(
            *passthrough_columns,
            data.alias("data"),
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("body")).alias("content"),
        )
        .select("*", F.posexplode_outer("data").alias("position", "element"))
        .select(
            *passthrough_columns,
            "position",
            date_time.alias("date_time"),
            *(f"element.{name}" for name in MEASURES),
            F.when(is_missing_time, "no_time")
            .otherwise(F.col("reason"))
            .alias("reason"),
            F.when(is_missing_time, F.to_json(element))
            .otherwise(F.col("content"))
            .alias("content"),
        )
    )
