"""The crawl schedule: once a week, on Sunday at 03:24."""

from datetime import datetime, timedelta

from pyspark.sql import Column

from recordflow.functions.times import interval

RUN_START_OFFSET = timedelta(hours=3, minutes=24)
# A record is late if the delay between observation and arrival exceeds this threshold.
LATE_AFTER = timedelta(hours=1)

# Timestamp used when a job is given no run time. Fixed so that trial runs are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 4, 7) + RUN_START_OFFSET


def first_run_after_week(week_start: Column) -> Column:
    """Return the first scheduled run time after the week beginning on ``week_start`` (a Sunday)."""
    return week_start.cast("timestamp_ntz") + interval(
        timedelta(weeks=1) + RUN_START_OFFSET
    )
