"""Live and recorded response sources for the station and laboratory services.

A source is a function that maps requests to the available responses. The library stores no service
endpoints or credentials: the caller's fetch function handles all network I/O.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwind.defaults import AIR_MATRIX, PM10_PARAMETER
from siltwind.functions.times import parse_iso_date
from siltwind.operators.partitioning import join_lookup
from siltwind.operators.versions import last_per_key
from siltwind.schemas import BIGINT, INT, STRING, TIMESTAMP, record
from siltwind.sources.lab_replies import parse_reply_bodies, filter_replies


@dataclass(frozen=True)
class LabRequest:
    """A laboratory query: matrix and parameter codes, and optional inclusive sampling date bounds."""

    start: date | None = None
    end: date | None = None
    matrix: int = AIR_MATRIX
    parameter: int = PM10_PARAMETER


ReplySource = Callable[[DataFrame], DataFrame]

# Returns one ``lab_payloads`` row per station and page, with a null body if none is available.
LabSource = Callable[[LabRequest], DataFrame]

WINDOW_KEYS = ("station_id", "start_ts")
PAGE_KEYS = ("station_id", "page")

FETCHED_WINDOWS = record(
    station_id=BIGINT, start_ts=BIGINT, end_ts=BIGINT, fetched_at=TIMESTAMP, body=STRING
)
FETCHED_PAGES = record(station_id=BIGINT, page=INT, fetched_at=TIMESTAMP, body=STRING)


def recorded_station_service(replies: DataFrame) -> ReplySource:
    """Create a source that replays the latest recorded response per station and window start."""

    def get_replies(windows: DataFrame) -> DataFrame:
        requested_df = join_lookup(replies, windows, WINDOW_KEYS, "left_semi")
        return last_per_key(requested_df, WINDOW_KEYS, ["fetched_at", "payload_id"])

    return get_replies


def live_station_service(
    fetch: Callable[[int, int, int], str | None], connections: int = 8
) -> ReplySource:
    """Create a source that calls ``fetch(station_id, start_ts, end_ts)`` for each window.

    ``fetch`` runs on the executors and returns the response body, or ``None`` if the window has no
    data. An exception fails the task, which Spark then retries. At most ``connections`` calls run
    concurrently.
    """

    def fetch_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for windows in batches:
            bodies = [fetch(*window) for window in windows.itertuples(index=False)]
            yield windows.assign(fetched_at=_utc_now(), body=bodies)

    def get_replies(windows: DataFrame) -> DataFrame:
        return (
            windows.select("station_id", "start_ts", "end_ts")
            .repartition(connections, *WINDOW_KEYS)
            .mapInPandas(fetch_windows, FETCHED_WINDOWS)
            .where(F.col("body").isNotNull())
            .withColumn("payload_id", F.xxhash64(*WINDOW_KEYS, "fetched_at"))
        )

    return get_replies


def recorded_lab_service(replies: DataFrame) -> LabSource:
    """Create a source that replays each page's latest valid response, filtering results by date."""

    def get_replies(request: LabRequest) -> DataFrame:
        def is_in_date_range(result: Column) -> Column:
            sample_date = parse_iso_date(result["muestra"]["fecha"])
            return sample_date.between(
                request.start or sample_date, request.end or sample_date
            )

        filtered_body = F.to_json(
            F.struct(F.filter("results", is_in_date_range).alias("results"))
        )
        body = filtered_body if request.start or request.end else F.col("body")
        parsed_df = parse_reply_bodies(
            filter_replies(replies, request.matrix, request.parameter)
        )
        is_valid = F.col("reason").isNull()
        pages_df = parsed_df.withColumns(
            {"readable": is_valid, "body": F.when(is_valid, body)}
        )
        pages_df = pages_df.select(*replies.columns, "readable")
        order_by = ["readable", "fetched_at", "payload_id"]
        return last_per_key(pages_df, PAGE_KEYS, order_by).drop("readable")

    return get_replies


def live_lab_service(
    stations: DataFrame,
    list_pages: Callable[[int, LabRequest], Iterable[int]],
    fetch: Callable[[int, int, LabRequest], str | None],
    connections: int = 8,
) -> LabSource:
    """Create a source that lists and fetches each station's pages from the laboratory service.

    ``list_pages(station_id, request)`` and ``fetch(station_id, page, request)`` both run on the
    executors, and a station's pages are distributed across all ``connections``. ``fetch`` returns
    the response body or ``None``. An exception fails the task, which Spark then retries.
    """

    def get_replies(request: LabRequest) -> DataFrame:
        def list_station_pages(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["station_id"]
                pages = [
                    (station, page)
                    for station in ids
                    for page in list_pages(station, request)
                ]
                yield pd.DataFrame(pages, columns=PAGE_KEYS)

        def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for page in (
                page for batch in batches for page in batch.itertuples(index=False)
            ):
                reply = (*page, _utc_now(), fetch(*page, request))
                yield pd.DataFrame([reply], columns=FETCHED_PAGES.names)

        ids_df = stations.select("station_id").repartition(connections, "station_id")
        pages_df = ids_df.mapInPandas(
            list_station_pages, FETCHED_PAGES[:2]
        ).repartition(connections, *PAGE_KEYS)
        return pages_df.mapInPandas(fetch_pages, FETCHED_PAGES).withColumns(
            {
                "matriz": F.lit(request.matrix),
                "parametro": F.lit(request.parameter),
                "payload_id": F.xxhash64(*PAGE_KEYS, "fetched_at"),
            }
        )

    return get_replies


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
