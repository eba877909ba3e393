"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Several built-ins (``date_trunc``, ``timestampdiff``, ``unix_timestamp``) first convert to the session
time zone, which shifts timestamps in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

# yyyy-MM-dd HH:mm with optional seconds and fractional seconds; year 0000 is rejected.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d(\.\d{1,6})?)?\z"

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal, dropping any time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'")


def parse_timestamp(text: str) -> Column:
    """Parse the named column at minute, second or sub-second precision. Other values become null."""
    column = col(text)
    return when(column.rlike(_TIMESTAMP_PATTERN), column.try_cast("timestamp_ntz"))


def _microseconds_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return _microseconds_between(start, end) / 3_600_000_000


def ntz_to_utc_instant(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to an instant, interpreting it as UTC."""
    return timestamp_micros(
        _microseconds_between(timestamp_ntz_literal(_EPOCH), timestamp)
    )


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(_EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(
        instant
    )


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Floor ``timestamp`` to a bucket of size ``width``. Buckets align to midnight if ``width`` divides a day."""
    origin = timestamp_ntz_literal(datetime.min)
    seconds = (timestamp - origin).cast("long")
    return origin + (seconds - seconds % int(width.total_seconds())) * lit(
        timedelta(seconds=1)
    )
