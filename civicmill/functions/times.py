"""Timestamp parsing and date helpers. Strings are parsed as UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmill.functions.labels import first_matching_label
from civicmill.functions.text import is_full_match

# A datetime literal, or the name of a timestamp column.
TimestampLike = datetime | str

UTC_ZONE = "UTC"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Patterns for 03/04/2021 05:06:07 PM, 3/4/2021 5:06:07 PM and 2021-03-04 17:06:07 (space or T separator).
EXPORT_TIMESTAMP_PATTERN = (
    r"\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
)
SHORT_TIMESTAMP_PATTERN = r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]"
ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ Tt]\d\d:\d\d:\d\d"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in any supported format, returning null for other formats or invalid values.

    A regex match selects the format first, because each failed parse incurs the cost of a JVM exception.
    """
    return (
        parse_export_timestamp(text)
        .when(
            is_full_match(text, SHORT_TIMESTAMP_PATTERN),
            _parse_as_utc(text, "M/d/yyyy h:mm:ss a"),
        )
        .when(
            is_full_match(text, ISO_TIMESTAMP_PATTERN),
            _parse_as_utc(F.overlay(text, F.lit(" "), 11), "yyyy-MM-dd HH:mm:ss"),
        )
    )


def parse_export_timestamp(text: Column) -> Column:
    """Parse a timestamp strictly in the standard export format, returning null for anything else.

    Nearly all timestamps use this format, and fixed-position parsing is twice as fast as a formatter.
    """

    def digits_at(position: int, length: int = 2) -> Column:
        return text.substr(position, length)

    epoch_day = F.unix_date(
        F.concat_ws("-", digits_at(7, 4), digits_at(1), digits_at(4)).try_cast("date")
    )
    hour = digits_at(12).cast("int") % 12 + F.when(
        text.substr(21, 1).isin("P", "p"), 12
    ).otherwise(0)
    second_of_day = (
        hour * SECONDS_PER_HOUR
        + digits_at(15).cast("int") * 60
        + digits_at(18).cast("int")
    )
    return F.when(
        is_full_match(text, EXPORT_TIMESTAMP_PATTERN),
        F.timestamp_seconds(epoch_day.cast("long") * SECONDS_PER_DAY + second_of_day),
    )


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_timestamp_column(moment: TimestampLike, zone: str = UTC_ZONE) -> Column:
    """Convert a datetime or column name to a timestamp Column. Naive datetimes are interpreted in ``zone``."""
    if isinstance(moment, str):
        return F.col(moment)
    timestamp = F.lit(as_utc(moment).isoformat()).cast("timestamp")
    return timestamp if moment.tzinfo else local_to_utc(zone, timestamp)


def local_to_utc(zone: str, local_time: Column) -> Column:
    """Reinterpret a timestamp parsed as UTC as local time in ``zone``, and convert it to UTC.

    Times in a DST gap or overlap use the offset in effect before the transition.
    """
    return local_time if zone == UTC_ZONE else F.to_utc_timestamp(local_time, zone)


def classify_local_time(zone: str, local_time: Column) -> Column:
    """Classify a local time as unambiguous (``plain``), in a DST overlap (``repeated``) or in a DST gap (``skipped``)."""
    if zone == UTC_ZONE:
        return F.lit("plain")
    local_seconds = F.unix_seconds(local_time)
    utc_seconds = F.unix_seconds(local_to_utc(zone, local_time))

    def to_local(seconds: Column) -> Column:
        return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))

    overlap_seconds = (
        local_seconds + SECONDS_PER_DAY - to_local(utc_seconds + SECONDS_PER_DAY)
    )
    rules = {
        "skipped": to_local(utc_seconds) != local_seconds,
        "repeated": (overlap_seconds > 0)
        & (to_local(utc_seconds + overlap_seconds) == local_seconds),
    }
    return first_matching_label(rules, otherwise="plain")


def is_between(timestamp: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Check an inclusive range at second precision. Unlike ``between`` in a filter, evaluate ``timestamp`` only once."""
    start = F.unix_seconds(lower_bound)
    end = F.unix_seconds(upper_bound)
    return F.abs(2 * F.unix_seconds(timestamp) - (start + end)) <= end - start


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def month_index(
    year_column: str = "request_year", month_column: str = "request_month"
) -> Column:
    """Combine year and month into a sequential month index."""
    return F.col(year_column) * 12 + F.col(month_column)


def _parse_as_utc(text: Column, timestamp_format: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(timestamp_format + "X"))
