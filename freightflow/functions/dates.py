"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, expr, floor, lit, weekday


def booking_date() -> Column:
    """Return the date part of ``booked_at``."""
    return col("booked_at").cast("date").alias("booking_date")


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(date_col, weekday(date_col))


def interval_to_seconds(interval: Column) -> Column:
    """Convert the interval between two timestamps to whole seconds."""
    return interval.cast("bigint")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Using ``lit`` alone would make it time zone dependent."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    since_year_one = timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(
        interval_to_seconds(since_year_one) / math.ceil(bucket_width.total_seconds())
    )
