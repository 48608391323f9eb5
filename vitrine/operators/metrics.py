"""Aggregates over the purchase fact: KPIs, daily and monthly revenue, growth, group statistics.

All grouped aggregates are partial-plus-final hash aggregates, so a hot group
(one product or country holding a large share of rows) is combined map-side
before the shuffle.  Windows run only after aggregation to one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import month_label
from vitrine.functions.formatting import safe_ratio
from vitrine.functions.money import exact_mean, exact_sum
from vitrine.operators.quantiles import exact_quantiles


def kpis(fact: DataFrame, amount: str = "montant") -> DataFrame:
    """One row: total revenue (0 when empty), row count and mean amount (0 when empty)."""
    return fact.agg(
        F.coalesce(exact_sum(amount), F.lit(0.0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.when(F.count(F.lit(1)) == 0, F.lit(0.0)).otherwise(exact_mean(amount)).alias("avg_order_value"),
    )


def agg_daily(fact: DataFrame, date: str = "date", key: str = "id_achat", amount: str = "montant") -> DataFrame:
    """Per day: purchases with a non-null id, revenue and mean amount."""
    return (
        fact.filter(F.col(date).isNotNull())
        .groupBy(date)
        .agg(
            F.count(key).alias("transactions"),
            F.coalesce(exact_sum(amount), F.lit(0.0)).alias("revenue"),
            exact_mean(amount).alias("avg_ticket"),
        )
    )


def monthly_revenue(
    fact: DataFrame, ts: str = "date_achat", amount: str = "montant", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Revenue per observed 'YYYY-MM' month (per group when given); no gap filling."""
    g = list(group_cols)
    return (
        fact.filter(F.col(ts).isNotNull())
        .groupBy(*g, month_label(ts).alias("year_month"))
        .agg(F.coalesce(exact_sum(amount), F.lit(0.0)).alias("revenue"))
    )


def lag_previous(
    df: DataFrame, order_col: str, value: str, out: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the previous row's ``value`` in ``order_col`` order (within each partition).

    Without partition columns the window has a single partition, so use it only
    on aggregated series (one row per period).
    """
    w = Window.partitionBy(*partition_cols).orderBy(order_col)
    return df.withColumn(out, F.lag(value, 1).over(w))


def monthly_growth(monthly: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Previous observed month's revenue and growth ``(rev - prev) / prev``; null for a zero or missing prev."""
    g = list(partition_cols)
    with_prev = lag_previous(monthly, "year_month", "revenue", "revenue_prev", g)
    growth = safe_ratio(F.col("revenue") - F.col("revenue_prev"), F.col("revenue_prev"))
    return with_prev.select(*g, "year_month", "revenue", "revenue_prev", growth.alias("pct_change"))


def agg_monthly(fact: DataFrame) -> DataFrame:
    """Monthly revenue with previous month and month-over-month growth."""
    return monthly_growth(monthly_revenue(fact))


def revenue_by_country(fact: DataFrame, country: str = "pays", amount: str = "montant") -> DataFrame:
    """Revenue and row count per non-null country."""
    return (
        fact.filter(F.col(country).isNotNull())
        .groupBy(country)
        .agg(F.coalesce(exact_sum(amount), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )


def stats_by_product(
    fact: DataFrame, product: str = "produit", amount: str = "montant", mantissa_bits: int = 10
) -> DataFrame:
    """Per non-null product: count, revenue, mean, exact median and sample standard deviation."""
    rows = fact.filter(F.col(product).isNotNull())
    basic = rows.groupBy(product).agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(exact_sum(amount), F.lit(0.0)).alias("revenue"),
        exact_mean(amount).alias("mean"),
        F.stddev_samp(amount).alias("std"),
    )
    medians = exact_quantiles(rows, amount, [0.5], [product], names=["median"], mantissa_bits=mantissa_bits)
    return basic.join(medians, product, "left").select(product, "count", "revenue", "mean", "median", "std")


def quartiles_by(
    fact: DataFrame, group: str = "produit", amount: str = "montant", mantissa_bits: int = 10
) -> DataFrame:
    """Exact q1, median and q3 of ``amount`` per non-null group."""
    rows = fact.filter(F.col(group).isNotNull())
    return exact_quantiles(rows, amount, [0.25, 0.5, 0.75], [group], names=["q1", "q2", "q3"], mantissa_bits=mantissa_bits)


def approx_quartiles(df: DataFrame, amount: str = "montant", accuracy: int = 10_000) -> DataFrame:
    """Approximate q1, median and q3 in one pass with a mergeable sketch (rank error 1/accuracy)."""
    q = F.percentile_approx(amount, [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("__q")).select(
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q2"), F.col("__q")[2].alias("q3")
    )


def approx_median_by(
    df: DataFrame, group: str = "produit", amount: str = "montant", accuracy: int = 10_000
) -> DataFrame:
    """Approximate median per non-null group; each result is one of the group's amounts."""
    return (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.percentile_approx(amount, 0.5, accuracy).alias("median"))
    )


def approx_distinct_by(
    df: DataFrame, group: str, value: str, out: str = "customers", lg_k: int = 14
) -> DataFrame:
    """Approximate distinct ``value`` count per non-null group with an HLL sketch.

    The sketch stores exact coupons while a group is small, so small counts come
    out exact; at ``lg_k = 14`` the relative standard error is about 0.8 %.
    """
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(out)
    )
