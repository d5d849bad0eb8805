"""Epoch-millisecond time helpers, independent of the session time zone."""

from pyspark.sql import Column, functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def positive_millis(col: Column) -> Column:
    """The value when it is a positive epoch-millisecond time, else null."""
    return F.when(col > 0, col)


def millis_to_timestamp(col: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant."""
    return F.timestamp_millis(col)


def timestamp_to_millis(col: Column) -> Column:
    """TIMESTAMP instant to epoch milliseconds."""
    return F.unix_millis(col)


def truncate_millis(col: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``col``."""
    return F.floor(col / F.lit(width_ms)).cast("long") * F.lit(width_ms)


def epoch_day(col_ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(col_ms / F.lit(DAY_MS)).cast("int"))


def utc_message_time(col: Column) -> Column:
    """Broker time stored as a UTC wall clock (TIMESTAMP_NTZ) as an instant.

    Converting the wall clock from UTC to the session zone before the cast
    keeps the instant right whatever ``spark.sql.session.timeZone`` is.
    """
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col).cast("timestamp")
