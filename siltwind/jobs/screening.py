"""The first step of every ingestion job: parse a feed once and quarantine invalid records."""

import logging

from pyspark.sql import DataFrame

from siltwind.functions.times import parse_day_first_date, parse_iso_or_epoch_date
from siltwind.operators.history import with_times
from siltwind.sources import (
    history_documents,
    history_exports,
    lab_replies,
    station_replies,
)
from siltwind.sources.rejects import to_quarantine_rows, usable
from siltwind.storage.lake import Lake
from siltwind.storage.scratch import materialize

log = logging.getLogger(__name__)


def quarantine(
    lake: Lake,
    feed: str,
    parsed: DataFrame,
    origin_cols: tuple[str, str],
    incremental: bool = False,
) -> DataFrame:
    """Write a parsed feed's rejected rows to its quarantine table and log counts by reason.

    A full run overwrites the table; an ``incremental`` run appends only rows not already present.
    Returns all parsed rows, materialized to avoid parsing the feed again.
    """
    parsed = materialize(parsed, feed)
    table = lake.quarantine(feed)
    rejects = to_quarantine_rows(parsed, origin_cols)
    if incremental:
        table.append(rejects.subtract(table.read_or_empty()))
    else:
        table.replace(rejects)
    if log.isEnabledFor(logging.INFO):
        counts = dict(sorted(rejects.groupBy("reason").count().collect()))
        log.info("%s: quarantined %s", feed, counts or "nothing")
    return parsed


def validate_lab_results(
    lake: Lake, responses: DataFrame, incremental: bool = False
) -> DataFrame:
    """Return all versions of the lab results that have an ID, and quarantine the rest."""
    parsed = lab_replies.parse_results(responses)
    return usable(
        quarantine(lake, "lab_results", parsed, lab_replies.ORIGIN, incremental)
    )


def validate_readings(lake: Lake, responses: DataFrame) -> DataFrame:
    """Return the timestamped readings in newly polled station responses, including duplicates."""
    parsed = station_replies.parse_readings(responses)
    parsed = quarantine(
        lake, "station_replies", parsed, station_replies.ORIGIN, incremental=True
    )
    return usable(parsed)


def validate_documents(lake: Lake, documents: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp from column-oriented documents. Values remain strings."""
    parsed = with_times(
        history_documents.parse_documents(documents), parse_iso_or_epoch_date
    )
    return usable(
        quarantine(lake, "history_documents", parsed, history_documents.ORIGIN_COLUMNS)
    )


def validate_exports(lake: Lake, exports: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp from tab-separated exports. Values remain strings."""
    parsed = with_times(history_exports.parse_exports(exports), parse_day_first_date)
    return usable(quarantine(lake, "history_exports", parsed, history_exports.ORIGIN))
