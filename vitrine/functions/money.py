"""Sums of money that do not depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col

#: Amounts below this size are added as decimals with twelve places.
_LARGEST = 1e20


def exact_sum(amount: Column | str) -> Column:
    """The sum of an amount column as a double, rounded once; null without amounts.

    Each amount counts as the shortest decimal text that stands for it, so sums of parts add up to the
    sum of the whole.  If an amount is too large for that, or not finite, all are added as doubles.
    """
    c = _col(amount)
    exact = F.try_sum(c.try_cast("decimal(38,12)")).cast("double")
    return F.when(F.count_if(~(F.abs(c) < _LARGEST)) > 0, F.sum(c)).otherwise(F.coalesce(exact, F.sum(c)))


def exact_mean(amount: Column | str) -> Column:
    """The mean of an amount column from its exact sum; null without amounts."""
    return F.try_divide(exact_sum(amount), F.count(_col(amount)))
