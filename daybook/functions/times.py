"""Timestamp parsing and date arithmetic in UTC.

All expressions are independent of the session and system time zones. Unparseable input returns
null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    locate,
    month,
    octet_length,
    pmod,
    substring,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO date string, with optional time and UTC offset, into a timestamp.

    Strings without an offset are treated as UTC.
    """
    simple_timestamp = timestamp_seconds(_parse_simple_epoch_seconds(text))
    return when(_is_simple_timestamp(text), simple_timestamp).otherwise(
        _parse_iso_timestamp(text)
    )


def parse_second(text: Column | str) -> Column:
    """Parse like `parse_instant`, but return whole epoch seconds."""
    fallback_seconds = unix_seconds(_parse_iso_timestamp(text))
    return when(
        _is_simple_timestamp(text), _parse_simple_epoch_seconds(text)
    ).otherwise(fallback_seconds)


def parse_written_date(text: Column | str) -> Column:
    """Parse the date prefix of an ISO string, ignoring any time or offset, even if invalid."""
    text = trim(text)
    return when(
        text.rlike(rf"{_DATE_PATTERN}(?:[ T]|\z)"), substring(text, 1, 10)
    ).try_cast("date")


def time_bucket(second: Column, bucket_seconds: int) -> Column:
    """Return the fixed-width bucket index for an epoch second, counting from the epoch."""
    return floor(second / bucket_seconds)


def utc_date(second: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(time_bucket(second, SECONDS_PER_DAY).cast("int"))


def utc_hour(second: Column) -> Column:
    """Extract the UTC hour of the day (0-23) from epoch seconds."""
    return pmod(time_bucket(second, SECONDS_PER_HOUR), lit(24))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(day) * 12 + month(day)


def _is_simple_timestamp(text: Column | str) -> Column:
    """Check for the fast-path format `yyyy-MM-dd HH:mm:ss`, which parses three times as fast."""
    text = col(text) if isinstance(text, str) else text
    return (
        (octet_length(text) == 19)
        & (locate("-", text) == 5)
        & (locate(":", text) == 14)
        & (locate(":", text, 15) == 17)
        & ~text.startswith("0000")
    )


def _parse_simple_epoch_seconds(text: Column | str) -> Column:
    text = col(text) if isinstance(text, str) else text
    since_epoch = text.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return since_epoch.cast("interval second").cast("long")


def _parse_iso_timestamp(text: Column | str) -> Column:
    """Validate the ISO format, then cast to a timestamp.

    A cast alone would interpret a bare number as a year and a bare time as that time today.
    """
    text = trim(text)
    with_offset = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")
