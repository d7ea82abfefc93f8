"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from namesake.functions.text import ColumnOrName

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to(micros: Column, duration: int) -> Column:
    """Round ``micros`` down to a multiple of ``duration``."""
    return micros - pmod(micros, lit(duration))


def hour_start(timestamp: ColumnOrName) -> Column:
    return timestamp_micros(floor_to(unix_micros(timestamp), HOUR))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        (floor_to(unix_micros(timestamp), DAY) / DAY).cast("int")
    )


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the UTC month of a timestamp as ``YYYY-MM``."""
    return date_format(utc_date(timestamp), "yyyy-MM")
