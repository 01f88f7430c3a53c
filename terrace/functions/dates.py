"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(col) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(_c(col), "MMMM")


def weekend_flag(day_name_col, weekend=("Saturday", "Sunday")) -> Column:
    """1 when the day name is exactly one of ``weekend``, else 0."""
    return F.when(_c(day_name_col).isin(*weekend), F.lit(1)).otherwise(F.lit(0))


def month_start(col) -> Column:
    """First instant of the month, as a timestamp."""
    return F.date_trunc("month", _c(col))
