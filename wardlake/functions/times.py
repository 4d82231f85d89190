"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

from wardlake.functions import ColumnOrName

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return `run_time` in UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if run_time is None:
        return datetime.now(UTC)
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def format_month(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date, "yyyy-MM")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end` with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR
