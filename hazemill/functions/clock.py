"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and return wrong results
around daylight-saving transitions. These functions are independent of the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemill.functions.values import as_column

MICROS_PER_HOUR = 3_600_000_000

_DATE_WITH_OPTIONAL_TIME = r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?\z"


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO string. The time defaults to midnight."""
    return F.lit(text).cast("timestamp_ntz")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm[:ss]]`` with a space or ``T`` separator; return null if invalid."""
    return F.when(text.rlike(_DATE_WITH_OPTIONAL_TIME), text.try_cast("timestamp_ntz"))


def parse_time_as(text: Column, pattern: str) -> Column:
    """A time in a Spark datetime pattern such as ``dd/MM/yyyy HH.mm.ss``, or else null."""
    # Parse as UTC, because the time may fall in a DST gap in the session time zone.
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    # Each failed parse throws an expensive exception, so skip strings without the separator.
    for separator in re.findall(r"^[A-Za-z ]*([-/.:,])", pattern):
        utc_timestamp = F.when(text.contains(separator), utc_timestamp)
    return from_epoch_micros(F.unix_micros(utc_timestamp))


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def week_start_date(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(to_calendar_date(timestamp), "week")


def month_start_date(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole wall-clock hours since 1970-01-01, used as the key of hourly series."""
    return F.unix_date(to_calendar_date(timestamp)).cast("bigint") * 24 + F.hour(
        timestamp
    )


def hour_start(hour_number: Column | str = "hour_no") -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_literal("1970-01-01") + hours(as_column(hour_number))


def hours_since(origin: Column, timestamp: Column | str) -> Column:
    """Return the whole hours elapsed from ``origin`` to a later timestamp."""
    return (as_column(timestamp) - origin).cast("interval hour").cast("bigint")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    seconds = (as_column(timestamp) - timestamp_literal("1970-01-01")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``epoch_micros``."""
    return (
        timestamp_literal("1970-01-01") + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Extract the hour, weekday (0 for Monday), month and day of year."""
    return {
        "hour": F.hour(timestamp),
        "dayofweek": F.weekday(timestamp),
        "month": F.month(timestamp),
        "dayofyear": F.dayofyear(timestamp),
    }


def expand_hours(hour_numbers: set[int], before: int = 0, after: int = 0) -> set[int]:
    """Expand each epoch hour to include ``before`` preceding and ``after`` following hours."""
    return {
        hour + offset for hour in hour_numbers for offset in range(-before, after + 1)
    }
