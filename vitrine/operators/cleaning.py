"""Row-level cleaning operators: projections, filters, deduplication.

None of these runs a Spark action.  Deduplication uses ``row_number() == 1`` over
a key window, which Spark plans with a partial ``WindowGroupLimit`` before the
shuffle, so a key that holds a large share of the rows is cut down to one row
per input partition before it is moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import NA_TOKENS, na_to_null
from vitrine.operators.quantiles import iqr_fences

_RANK = "__rank"


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select and reorder columns."""
    return df.select(*cols)


def nulls_from_tokens(df: DataFrame, cols: Iterable[str], tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Turn cells equal to a missing-value token into null in the given text columns."""
    tokens = tuple(tokens)
    return df.withColumns({c: na_to_null(c, tokens) for c in cols})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def all_null(cols: Sequence[str], tokens: Iterable[str] | None = None) -> Column:
    """True when every column is null (or a missing-value token when ``tokens`` is given)."""
    cond = F.lit(True)
    for c in cols:
        value = na_to_null(c, tokens) if tokens is not None else F.col(c)
        cond = cond & value.isNull()
    return cond


def drop_blank_rows(df: DataFrame, data_cols: Sequence[str], tokens: Iterable[str] | None = NA_TOKENS) -> DataFrame:
    """Drop rows that are empty in every data column; lineage columns do not count."""
    return df.filter(~all_null(data_cols, tokens))


def filter_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is >= 0 (zero stays, null goes)."""
    return df.filter(F.col(col) >= 0)


def filter_iqr(df: DataFrame, col: str, k: float = 3.0, mantissa_bits: int = 10) -> DataFrame:
    """Keep rows within ``[q1 - k*IQR, q3 + k*IQR]``, fences computed once over the whole input.

    The one-row fence table enters the filter as scalar subqueries, so it is
    computed once and no join is planned.
    """
    bounds = iqr_fences(df, col, k, mantissa_bits).select(F.struct("lower", "upper")).scalar()
    marked = df.withColumn("__fences", bounds)
    return marked.filter(F.col(col).between(F.col("__fences.lower"), F.col("__fences.upper"))).drop("__fences")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (all columns by default); nulls compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (which should be a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tie_breakers: Sequence[Column] = (),
    null_is_latest: bool = True,
) -> DataFrame:
    """Keep the row with the latest ``order_col`` per key.

    A null time counts as the latest by default (``null_is_latest=False`` makes it
    the earliest).  ``tie_breakers`` decide between rows with equal times.
    """
    c = F.col(order_col)
    first = c.desc_nulls_first() if null_is_latest else c.desc_nulls_last()
    return keep_first(df, keys, [first, *tie_breakers])


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_col: str, tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key in ascending ``order_col``, nulls last."""
    return keep_first(df, keys, [F.col(order_col).asc_nulls_last(), *tie_breakers])


def evaluate_once(df: DataFrame) -> DataFrame:
    """Keep computed columns as computed when later filters use them.

    Catalyst pushes a filter below a projection by copying the projection's
    expressions into the filter, so a filter on parsed columns would run every
    parser twice (once to filter, once to project).  Passing the rows through
    a one-element ``inline`` stops that rewrite; the parsers then run once per
    row, in the same stage.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that would leave half of the cluster's cores idle or more, before CPU-heavy parsing.

    Large inputs already arrive in many splits and pass through unchanged;
    only a small input read as a few splits is redistributed round-robin.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > target:
        return df
    return df.repartition(target)
