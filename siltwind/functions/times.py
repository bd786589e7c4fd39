"""Date and time parsing and conversion for the feeds. Unparseable input returns null."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache
from itertools import groupby
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Supported date and time formats.
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
DAY_FIRST_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/(\d{2}|(?!0000)\d{4})\z"
TWELVE_HOUR_TIME_PATTERN = r"^(0?[1-9]|1[0-2]):[0-5]\d [ap]\z"
INTEGER_PATTERN = r"^-?\d+\z"

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_or_epoch_date(text: Column) -> Column:
    """Parse a date from ``yyyy-MM-dd`` or UTC epoch milliseconds."""
    seconds = F.floor(text.try_cast("bigint") / 1000)
    from_epoch = epoch_to_timestamp(seconds).cast("date")
    return F.when(text.rlike(INTEGER_PATTERN), from_epoch).otherwise(
        parse_iso_date(text)
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid day/month/year date with a two- or four-digit year."""
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    century = (
        F.when(F.length(year) == 4, "")
        .when(year.try_cast("int") >= CENTURY_PIVOT, "19")
        .otherwise("20")
    )
    iso = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(text.rlike(DAY_FIRST_DATE_PATTERN), iso.try_cast("date"))


def parse_twelve_hour_time(day: Column, text: Column) -> Column:
    """Combine a date with a logger time such as ``1:30 p``. ``12:00 a`` is the start of the day."""
    hour = F.substring_index(text, ":", 1).try_cast("int") % 12
    is_pm = text.endswith("p").cast("int")
    minutes = (hour + 12 * is_pm) * 60 + F.substring(text, -4, 2).try_cast("int")
    timestamp = F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))
    return F.when(text.rlike(TWELVE_HOUR_TIME_PATTERN), timestamp)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``; return null outside years 1 to 9999."""
    timestamp = _epoch() + seconds * F.expr("INTERVAL '1' SECOND")
    return F.when(seconds.between(*EPOCH_SECONDS_RANGE), timestamp)


def utc_to_local(moment: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), zone, moment)


def to_instant(moment: Column, zone: Column) -> Column:
    """Convert local time in ``zone`` to an instant, using the earlier one if it is ambiguous."""
    since_epoch = F.convert_timezone(zone, F.lit("UTC"), moment) - _epoch()
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def to_wall_clock(instant: Column, zone: Column) -> Column:
    """Convert an instant to local time in ``zone``."""
    since_epoch = F.unix_micros(instant) * F.expr("INTERVAL '0.000001' SECOND")
    return utc_to_local(_epoch() + since_epoch, zone)


def day_start_epoch(day: Column, zone: Column | None = None) -> Column:
    """Return the start of the day in ``zone`` (UTC by default) as epoch seconds."""
    if zone is None:
        return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return F.unix_seconds(to_instant(day.cast("timestamp_ntz"), zone))


def in_date_range(moment: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    start = F.lit(start_date).cast("timestamp_ntz")
    end = F.date_add(F.lit(end_date), 1).cast("timestamp_ntz")
    return (moment >= start) & (moment < end)


def in_monthly_date_ranges(moment: Column, days: Collection[date]) -> Column:
    """Like ``in_date_range`` for non-contiguous dates, with one range per month in ``days``."""
    months = (
        list(month)
        for _, month in groupby(sorted(days), lambda day: day.replace(day=1))
    )
    return any_of([in_date_range(moment, month[0], month[-1]) for month in months])


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the query plan shallow."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def zone_or_utc(name: Column) -> Column:
    """Return ``name`` if it exactly matches an IANA time zone that Spark supports, else ``UTC``."""
    is_iana_zone = F.array_contains(F.split(F.lit(_zone_names()), ","), name)
    probe_timestamp = F.try_make_timestamp(*map(F.lit, (2000, 1, 1, 0, 0, 0)), name)
    return F.when(is_iana_zone & probe_timestamp.isNotNull(), name).otherwise("UTC")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


@cache
def _zone_names() -> str:
    return ",".join(sorted(available_timezones()))
