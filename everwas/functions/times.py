"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from everwas.functions.values import as_column

TICK = timedelta(microseconds=1)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal. `F.lit` would interpret the value in the system time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"times in a history have no zone, but got {timestamp.isoformat()}"
        )
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from `start` to `end` in decimal seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from `start` to `end` in microseconds."""
    return (seconds_between(start, end) * 1_000_000).cast("long")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss.SSSSSS` for clients whose timestamp type cannot represent the year 9999.

    `date_format` would convert through the session time zone and shift timestamps in a DST transition.
    """
    return F.overlay(
        F.lit("0000-00-00 00:00:00.000000"), as_column(timestamp).cast("string"), 1
    )
