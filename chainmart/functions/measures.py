"""Sums and ratios. Amounts are summed as exact decimals and cast to double only for reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(amount))


def sum_columns(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to the original column name."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def reported(column: str) -> Column:
    """Cast an exact amount to double for reporting, replacing null with 0."""
    return expr(f"double(coalesce({column}, 0)) AS {column}")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    dividend, divisor = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return when(divisor > 0, dividend.cast("double") / divisor.cast("double"))


def ratio_in_millionths(numerator: Column, denominator: Column) -> Column:
    """Return the ratio in whole millionths, rounded half away from zero, or null if the denominator is not positive.

    Spark's decimal division already rounds, so the remainder is subtracted before dividing to avoid double rounding.
    """
    dividend, divisor = (
        (amount * 10_000).cast("decimal(38,0)")
        for amount in (F.abs(numerator), denominator)
    )
    adjusted_dividend = dividend * 2_000_000 + divisor
    millionths = (adjusted_dividend - adjusted_dividend % (2 * divisor)) / (2 * divisor)
    return when(denominator > 0, when(numerator < 0, -millionths).otherwise(millionths))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds between two timezone-naive timestamps, unaffected by DST in the session time zone."""
    start_col, end_col = (
        col(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (start, end)
    )
    return (end_col - start_col).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional days between two timezone-naive timestamps."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def weeks_of_supply(available: Column | str, daily_sales: Column | str) -> Column:
    """Return the weeks of sales that available inventory covers, or null if daily sales are not positive."""
    return safe_divide(available, daily_sales) / DAYS_PER_WEEK
