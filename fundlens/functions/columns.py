"""Column expressions for keys, months and UTC calendar arithmetic.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation.  Time arithmetic goes through epoch microseconds, which makes
the results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column) -> Column:
    """Join key of an identifier: spaces trimmed, upper-cased.  NULL stays NULL."""
    return F.upper(F.trim(col_of(c)))


def month_start(c: str | Column) -> Column:
    """First day of the month named by text 'YYYY-MM' or 'YYYY-MM-DD'.

    Other text fails the query under ANSI casting rather than being guessed.
    """
    return F.trunc(col_of(c).cast("date"), "month")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_end_instant(month_first_day: str | Column) -> Column:
    """Last microsecond of the UTC calendar month starting on the given date."""
    next_month = F.add_months(col_of(month_first_day), 1)
    return F.timestamp_micros(
        F.unix_date(next_month).cast("long") * F.lit(MICROS_PER_DAY) - F.lit(1)
    )


def month_index(month_first_day: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    c = col_of(month_first_day)
    return F.year(c) * 12 + F.month(c) - 1


def is_position(financial_type: str | Column) -> Column:
    """Rows that are positions rather than cash; a NULL type counts as a position."""
    return F.coalesce(col_of(financial_type) != F.lit("CASH"), F.lit(True))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)


def signed_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator with x/0 = +-infinity by the sign of x and 0/0 = NULL."""
    inf = F.lit(float("inf"))
    return (
        F.when(denominator != 0, numerator / denominator)
        .when(numerator > 0, inf)
        .when(numerator < 0, -inf)
    )


def product_of(values: Column) -> Column:
    """Product of an array of doubles, multiplied in array order."""
    return F.aggregate(values, F.lit(1.0), lambda acc, x: acc * x)
