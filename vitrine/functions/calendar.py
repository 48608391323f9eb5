"""Calendar expressions for date dimensions and month series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Date, day of month, ISO-8601 week, month and calendar year of a timestamp.

    The week is the ISO week while the year is the calendar year, so 2024-12-30
    is week 1 of year 2024.
    """
    d = F.to_date(_col(c))
    return {
        "date": d,
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
    }


def month_label(c: Column | str) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(label: Column | str) -> Column:
    """Midnight of the first day of a 'YYYY-MM' month."""
    return F.concat(_col(label), F.lit("-01")).try_cast("timestamp_ntz")
