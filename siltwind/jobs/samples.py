"""Lab sample jobs: land raw responses, rebuild the samples table, and merge corrections."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import AIR_MATRIX, PM10_PARAMETER
from siltwind.jobs.screening import quarantine, validate_lab_results
from siltwind.operators.partitioning import spread
from siltwind.operators.samples import (
    current_versions,
    filter_measured,
    nan_values_to_null,
)
from siltwind.operators.versions import last_per_key
from siltwind.schemas import DELIVERY_FIELDS
from siltwind.sources import lab_replies
from siltwind.sources.rejects import usable
from siltwind.sources.services import LabRequest, LabSource
from siltwind.storage.lake import Lake

log = logging.getLogger(__name__)


def land_lab_replies(
    lake: Lake,
    responses: DataFrame,
    matrix: int = AIR_MATRIX,
    parameter: int = PM10_PARAMETER,
) -> DataFrame:
    """Overwrite the raw folder with the latest valid response per station and page, unmodified.

    All responses are validated before existing data is overwritten, and a malformed response never
    takes precedence over a valid one. Returns the new contents of the folder.
    """
    parsed = (
        lab_replies.parse_reply_bodies(
            lab_replies.filter_replies(responses, matrix, parameter)
        )
        .withColumns(
            {"n_results": F.array_size("results"), "position": F.lit(None).cast("int")}
        )
        .drop("results")
    )
    valid = usable(quarantine(lake, "lab_replies", parsed, lab_replies.ORIGIN))
    latest = last_per_key(valid, ["station_id", "page"], ["fetched_at", "payload_id"])
    return lake.raw_lab_pages.replace(latest)


def clean_samples(
    lake: Lake,
    responses: DataFrame,
    matrix: int = AIR_MATRIX,
    parameter: int = PM10_PARAMETER,
) -> DataFrame:
    """Overwrite the samples table and its JSON snapshot with the latest version of each result.

    Detection-limit rows are filtered out only after the latest version is selected, so a correction
    can retract a result. Returns the stored table.
    """
    return _overwrite_samples(
        lake, lab_replies.filter_replies(responses, matrix, parameter)
    )


def clean_landed_samples(lake: Lake) -> DataFrame:
    """Rebuild the samples table like ``clean_samples``, using all pages in the raw folder."""
    return _overwrite_samples(lake, spread(lake.raw_lab_pages.read()))


def fetch_samples(
    lake: Lake, source: LabSource, request: LabRequest = LabRequest()
) -> DataFrame:
    """Query the source once, land the responses, and rebuild the samples table from them.

    Pages with no valid response are quarantined without failing the run. Returns the stored table.
    """
    land_lab_replies(lake, source(request), request.matrix, request.parameter)
    return clean_landed_samples(lake)


def initialize_samples(lake: Lake, stored: DataFrame) -> None:
    """Initialize the merged samples table from ``stored``. No-op if already initialized.

    The initial rows have null delivery metadata, so they rank as older than any merged result.
    """
    null_delivery_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in DELIVERY_FIELDS.items()
    }
    lake.merged_samples.write(
        0, nan_values_to_null(stored).withColumns(null_delivery_cols)
    )


def merge_lab_results(
    lake: Lake,
    responses: DataFrame,
    matrix: int = AIR_MATRIX,
    parameter: int = PM10_PARAMETER,
) -> DataFrame:
    """Upsert late-arriving and corrected results, including flagged ones, as one atomic batch.

    A result never overwrites a more recently fetched version, even across runs. Returns the merged
    table, with an ``action`` of ``inserted``, ``updated`` or ``kept`` per row.
    """
    table = lake.merged_samples
    filtered = lab_replies.filter_replies(responses, matrix, parameter)
    incoming = current_versions(validate_lab_results(lake, filtered, incremental=True))
    existing = table.read_near(incoming).select(
        "sample_id", F.struct(*DELIVERY_FIELDS).alias("known")
    )
    table.merge(table.next_batch(), incoming, current_versions)
    action = F.when(F.col("known").isNull(), "inserted")
    action = action.when(F.col("known") <= F.struct(*DELIVERY_FIELDS), "updated").alias(
        "action"
    )
    actions = incoming.join(existing, "sample_id", "left").select("sample_id", action)
    merged = table.read().drop(*DELIVERY_FIELDS)
    return merged.join(actions, "sample_id", "left").fillna({"action": "kept"})


def _overwrite_samples(lake: Lake, responses: DataFrame) -> DataFrame:
    results = validate_lab_results(lake, responses)
    error_counts = results.agg(
        F.count_if(F.col("valor_text").isNotNull() & F.col("valor").isNull()),
        F.count_if(F.col("fecha_text").isNotNull() & F.col("fecha").isNull()),
    ).first()
    log.info(
        "lab_results: %d unreadable values and %d unreadable dates became null",
        *error_counts
    )
    samples = lake.samples.replace(filter_measured(current_versions(results)))
    lake.samples_snapshot.replace(samples)
    return samples
