"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    from_utc_timestamp,
    lit,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
)

MARKET_TIMEZONE = "America/Argentina/Buenos_Aires"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def to_local_time(instant: Column | str, zone: str = MARKET_TIMEZONE) -> Column:
    """Convert ``instant`` to local time in ``zone``, as a ``timestamp_ntz``."""
    micros = unix_micros(from_utc_timestamp(instant, zone))
    return timestamp_add(
        "MICROSECOND", micros, expr("timestamp_ntz '1970-01-01 00:00:00'")
    )


def local_date(instant: Column | str, zone: str = MARKET_TIMEZONE) -> Column:
    """Return the calendar date of ``instant`` in ``zone``."""
    return to_local_time(instant, zone).cast("date")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_micros(unix_date(day).cast("long") * (24 * MICROS_PER_HOUR))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return seconds from ``start`` to ``end``, rounded half-up to one decimal; null on overflow (about 30 years)."""
    micros = (unix_micros(end) - unix_micros(start)).cast("decimal(20,0)")
    return (micros / MICROS_PER_SECOND).try_cast("decimal(10,1)")


def days_before(day: date | None, days: int = 0) -> Column:
    """Subtract ``days`` from the date literal ``day``. Returns null for ``None``, so filters on it match nothing."""
    return date_sub(lit(day).cast("date"), days)
