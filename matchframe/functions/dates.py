"""Strict date and timestamp parsers. Invalid input yields null, and results don't depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported year range, and the pivot from which two-digit years are read as 19xx.
FIRST_YEAR, LAST_YEAR = "1678", "2261"
CENTURY_PIVOT = "70"

ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
DAY_FIRST_PATTERN = r"\A\d\d?/\d\d?/(?:\d{4}|\d\d)\z"
FIXED_WIDTH_DAY_FIRST_PATTERN = r"\A\d\d/\d\d/(?:20\d\d|[0-6]\d)\z"
ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-mm-dd`` format."""
    is_valid = text.rlike(ISO_DATE_PATTERN) & F.substring(text, 1, 4).between(
        FIRST_YEAR, LAST_YEAR
    )
    return F.when(is_valid, text.try_cast("date"))


def result_date(text: Column) -> Column:
    """Parse a match date in day/month/year or ``yyyy-mm-dd`` format, ignoring leading and trailing spaces."""
    trimmed = F.trim(text)
    day = F.substring_index(trimmed, "/", 1)
    month = F.substring_index(F.substring_index(trimmed, "/", 2), "/", -1)
    raw_year = F.substring_index(trimmed, "/", -1)
    year = F.lpad(raw_year, 4, F.when(raw_year >= CENTURY_PIVOT, "19").otherwise("20"))
    day_first = F.when(
        year.between(FIRST_YEAR, LAST_YEAR),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )
    # Fast path: fixed-width dates parse to the same result without trimming or searching for delimiters.
    parts = F.lpad(text.substr(7, 4), 4, "20"), text.substr(4, 2), text.substr(1, 2)
    fixed_width = F.when(
        text.rlike(FIXED_WIDTH_DAY_FIRST_PATTERN),
        F.concat_ws("-", *parts).try_cast("date"),
    )
    return fixed_width.when(trimmed.rlike(DAY_FIRST_PATTERN), day_first).otherwise(
        iso_date(trimmed)
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with microsecond precision, assuming UTC if it has no offset."""
    date_time, seconds, offset = (
        F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    normalised = F.concat(
        date_time,
        F.when(seconds == "", ":00").otherwise(seconds),
        F.when(offset == "", "Z").otherwise(offset),
    )
    return F.when(date_time != "", normalised.try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        _floor_divide(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return _floor_divide(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are ambiguous, so they raise ``ValueError``."""
    if timestamp.tzinfo is None:
        raise ValueError("The clock needs a time zone.")
    return timestamp.astimezone(UTC)


def format_utc_timestamp(timestamp: datetime) -> str:
    """Format a datetime for release documents: ISO 8601 in UTC, with microseconds and an offset."""
    return to_utc(timestamp).isoformat(timespec="microseconds")


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))
