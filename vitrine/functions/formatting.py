"""Formatting and arithmetic helpers for reports and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional seconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def format_timestamp(c: Column | str, missing: str = "N/A") -> Column:
    """'YYYY-MM-DD HH:MM:SS' (fraction dropped), or ``missing`` for null."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss"), F.lit(missing))


def _with_fraction(c: Column, base: str) -> Column:
    return F.when(
        F.date_format(c, "SSSSSS") == F.lit("000000"), F.date_format(c, base)
    ).otherwise(F.date_format(c, base + ".SSSSSS"))


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text 'YYYY-MM-DDTHH:MM:SS', with six fraction digits only when non-zero."""
    return _with_fraction(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def csv_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS', with six fraction digits only when non-zero."""
    return _with_fraction(_col(c), "yyyy-MM-dd HH:mm:ss")


def format_money(c: Column | str, suffix: str = " €") -> Column:
    """Two decimals rounded half up from the shortest decimal form, no grouping, plus ``suffix``."""
    amount = _col(c).cast("decimal(38,2)").cast("string")
    return F.concat(amount, F.lit(suffix))


def safe_ratio(num: Column | str, den: Column | str, default: Column | None = None) -> Column:
    """``num / den``; a zero or null divisor gives ``default`` (null when not given)."""
    n, d = _col(num), _col(den)
    result = F.try_divide(n, d)
    if default is None:
        return F.when(d != 0, result)
    return F.when(d.isNull() | (d == 0), default).otherwise(result)
