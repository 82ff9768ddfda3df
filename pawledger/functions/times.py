"""Date and time expressions for timezone-naive timestamps.

Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert ``timestamp_ntz`` values through the
session time zone, where a daylight saving transition can shift them. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, make_dt_interval, substring, trunc


def to_day(column: str) -> Column:
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month. Grouping by this and formatting later is cheaper than string keys."""
    return trunc(to_day(column), "month")


def format_year_month(column: str) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return substring(to_day(column).cast("string"), 1, len("YYYY-MM"))


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_day(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def seconds_between(start: str, end: str) -> Column:
    return (col(end) - col(start)).cast("bigint")


def format_timestamp(column: str) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS."""
    return substring(col(column).cast("string"), 1, len("YYYY-MM-DD HH:MM:SS"))
