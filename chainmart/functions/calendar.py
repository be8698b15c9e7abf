"""Column expressions for calendar periods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofweek,
    dayofyear,
    floor,
    hour,
    trunc,
    unix_date,
    weekday,
)


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def quarter_start(date_col: Column | str) -> Column:
    return trunc(date_col, "quarter")


def week_start(date_col: Column | str) -> Column:
    return trunc(date_col, "week")


def epoch_hours(timestamp_col: str) -> Column:
    """Return whole hours since the Unix epoch for a timezone-naive timestamp."""
    return unix_date(col(timestamp_col).cast("date")) * 24 + hour(timestamp_col)


def week_from_first_monday(date_col: Column | str) -> Column:
    """Return the week of the year (0-53). Week 1 starts on the first Monday; unlike ISO weeks, none spans two years."""
    return floor((dayofyear(date_col) + 6 - weekday(date_col)) / 7)


def days_from_sunday(date_col: Column | str) -> Column:
    return dayofweek(date_col) - 1
