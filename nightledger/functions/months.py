"""Month-mask arithmetic for date intervals.

A set of days inside one calendar month fits in a 64-bit integer: bit ``d - 1``
is day ``d`` of the month. An inclusive run of days ``a..b`` is the mask
``(1 << b) - (1 << (a - 1))``. Unions are ``bit_or``, intersections ``&`` and
day counts ``bit_count``. Working at room-month grain instead of room-day grain
cuts the rows about thirty-fold while keeping day-exact answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _shl(bits: Column) -> Column:
    """``1L << bits`` with a column shift (the Python API takes only an int)."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bits.cast("int"))


def day_run_mask(first_day: Column, last_day: Column) -> Column:
    """Mask of days ``first_day..last_day`` (day-of-month numbers, inclusive)."""
    return _shl(last_day) - _shl(first_day - F.lit(1))


def explode_months(
    df: DataFrame,
    start_col: str,
    end_col: str,
    month_col: str = "month",
    mask_col: str = "mask",
) -> DataFrame:
    """One row per calendar month touched by the inclusive interval, with its day mask.

    Rows with ``start > end`` or a NULL bound give no rows. The interval columns
    are kept, so callers can drop them once masks are built.
    """
    valid = df.where(F.col(start_col) <= F.col(end_col))
    months = F.sequence(
        F.trunc(F.col(start_col), "month"),
        F.trunc(F.col(end_col), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    exploded = valid.withColumn(month_col, F.explode(months))
    m = F.col(month_col)
    first = F.when(F.col(start_col) > m, F.dayofmonth(F.col(start_col))).otherwise(F.lit(1))
    last = F.when(F.col(end_col) < F.last_day(m), F.dayofmonth(F.col(end_col))).otherwise(
        F.dayofmonth(F.last_day(m))
    )
    return exploded.withColumn(mask_col, day_run_mask(first, last))


def mask_days(mask: Column) -> Column:
    """Number of days in a mask, as BIGINT."""
    return F.bit_count(mask).cast("long")


def last_day_bit(month: Column) -> Column:
    """Mask holding only the month's last day."""
    d = F.dayofmonth(F.last_day(month))
    return _shl(d - F.lit(1))


def mask_dates(month: Column, mask: Column) -> Column:
    """The days in a mask, as an array of dates."""
    return F.filter(F.sequence(month, F.last_day(month)), lambda _, i: mask.bitwiseAND(_shl(i)) != 0)
