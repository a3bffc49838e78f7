"""Calendar helpers: day, month start, 'YYYY-MM' label and month number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def ym_label(day: Column) -> Column:
    """'YYYY-MM' text of a date's month."""
    return F.date_format(day, "yyyy-MM")


def month_number(day: Column) -> Column:
    """year * 12 + month, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day)


def ym_number(ym: Column) -> Column:
    """Month number of a 'YYYY-MM' label."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")
