"""Load downloaded station history into the readings table."""

from datetime import date

from pyspark.sql import DataFrame

from siltwind.defaults import HISTORY_CUTOFF
from siltwind.jobs.screening import validate_documents, validate_exports
from siltwind.operators.history import before_cutoff, fill_no_signal
from siltwind.operators.readings import with_lineage
from siltwind.sources import history_documents, history_exports
from siltwind.storage.lake import Lake


def parse_document_readings(
    lake: Lake, documents: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Parse column-oriented documents into typed readings, forward-filling no-signal values."""
    valid_rows = validate_documents(lake, documents)
    if cutoff is not None:
        valid_rows = before_cutoff(valid_rows, cutoff)
    return fill_no_signal(valid_rows, history_documents.ORIGIN_COLUMNS)


def parse_export_readings(lake: Lake, exports: DataFrame) -> DataFrame:
    """Parse tab-separated exports into typed readings, forward-filling no-signal values."""
    return fill_no_signal(validate_exports(lake, exports), history_exports.ORIGIN)


def clean_history(
    lake: Lake, documents: DataFrame, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Overwrite the readings table and its JSON snapshot with the history before the cutoff."""
    readings = parse_document_readings(lake, documents, cutoff)
    stored = lake.readings.replace(
        with_lineage(readings, "history", *history_documents.ORIGIN_COLUMNS)
    )
    lake.history_snapshot.replace(stored)
    return stored


def clean_exports(lake: Lake, exports: DataFrame) -> DataFrame:
    """Overwrite the readings table with the readings from tab-separated exports."""
    readings = parse_export_readings(lake, exports)
    return lake.readings.replace(
        with_lineage(readings, "export", *history_exports.ORIGIN)
    )
