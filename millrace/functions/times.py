"""Date and timestamp helpers.

Timestamps are stored as timezone-naive UTC (``timestamp_ntz``). These helpers do not depend on the
session time zone, so a job gives the same result on every cluster.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# For Spark's JSON and CSV writers, which otherwise truncate to milliseconds. The readers preserve
# full precision and are faster without an explicit format.
ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def ntz_to_timestamp(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_seconds(
        (utc_time - timestamp_ntz_lit(EPOCH)).cast("decimal(18,6)")
    )


def epoch_micros(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the epoch."""
    return F.unix_micros(ntz_to_timestamp(utc_time))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_lit(EPOCH)
    )


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / 86400).try_cast("int"))


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check that a date column is in ``dates``. Literals are sent as strings to allow any year."""
    return F.col(column).isin([F.lit(day.isoformat()).cast("date") for day in dates])


def date_key(date_column: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(date_column) * 10000 + F.month(date_column) * 100 + F.day(date_column)
