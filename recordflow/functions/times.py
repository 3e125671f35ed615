"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_sub, dayofweek, expr, lit


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. A run uses a single one for all its rows, so task retries are deterministic."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")


def week_start(timestamp: Column) -> Column:
    """Return the Sunday that starts the crawl week containing the timestamp."""
    day = timestamp.cast("date")
    return date_sub(day, dayofweek(day) - 1)


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as a decimal."""
    return (end - start).cast("decimal(20,6)")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of the given duration that contains the timestamp."""
    return call_function(
        "div", timestamp - timestamp_literal(datetime.min), interval(duration)
    )
