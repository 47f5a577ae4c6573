"""Arithmetic on wall-clock timestamps (`timestamp_ntz`) with second precision.

`date_trunc` and `timestampdiff` convert these values through the session time zone, which shifts them around
daylight saving transitions. `hour` and `to_date` allocate calendar objects, which costs about as much as reading
the column. These functions use epoch seconds instead and give the same result in every time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    pmod,
    unix_timestamp,
    weekday,
    year,
)

from meterlake.functions.columns import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def wall_clock(moment: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_timestamp(end) - unix_timestamp(start)


def add_minutes(moment: Column | str, minutes: Column | int) -> Column:
    return as_column(moment) + expr("INTERVAL 1 MINUTE") * minutes


def time_bucket(moment: Column | str, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index since the Unix epoch, a cheap key for grouping by hour or day."""
    return floor(unix_timestamp(moment) / bucket_seconds)


def time_bucket_start(bucket_index: Column | str, bucket_seconds: int) -> Column:
    """Return the start timestamp of a `time_bucket` index."""
    return wall_clock(date(1970, 1, 1)) + expr(
        f"INTERVAL {bucket_seconds} SECOND"
    ) * as_column(bucket_index)


def day_of(moment: Column | str) -> Column:
    return date_from_unix_date(time_bucket(moment, SECONDS_PER_DAY).cast("int"))


def hour_of_day(moment: Column | str) -> Column:
    return pmod(time_bucket(moment, SECONDS_PER_HOUR), lit(24)).cast("int")


def is_weekend(moment: Column | str) -> Column:
    return weekday(day_of(moment)) >= 5


def month_index(day: Column | str) -> Column:
    """Return months since the start of year 0, so consecutive months differ by one across year boundaries."""
    return year(day) * 12 + month(day) - 1
