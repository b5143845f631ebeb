"""Date and timestamp functions in UTC, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    substr,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def to_utc_date(instant: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return instant.astimezone(UTC).date()


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def is_in_dates(day: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether ``day`` is in ``dates``. Uses ISO strings because PySpark cannot pass early years as dates."""
    return as_column(day).isin([d.isoformat() for d in dates])


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, returning null if invalid. The offset defaults to UTC and the time to midnight."""
    text = trim(text)
    time_padding = substr(lit("YYYY-MM-DD 00:00:00"), length(text) + 1)
    zoned = when(text.rlike(rf"{_UTC_OFFSET_PATTERN}\z"), text).otherwise(
        concat(text, time_padding, lit("Z"))
    )
    well_formed = text.rlike(
        rf"^{_ISO_DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}?)?)?\z"
    )
    return when(well_formed, zoned.try_cast("timestamp"))
