"""Dashboard queries: filters, rankings, top-k lists, date bounds and headline figures."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.formatting import format_money, format_timestamp, safe_ratio
from vitrine.functions.calendar import month_start


def filter_date_range(
    df: DataFrame, col: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Keep rows whose calendar date lies in ``[start, end]``; a missing bound is open.

    On a timestamp column the bounds become ``ts >= start`` and ``ts < end + 1 day``
    on the column itself, so Parquet scans can skip row groups outside the range.
    """
    field = df.schema[col].dataType
    if isinstance(field, (T.TimestampNTZType, T.TimestampType)):
        ts_type = "timestamp_ntz" if isinstance(field, T.TimestampNTZType) else "timestamp"
        if start is not None:
            df = df.filter(F.col(col) >= F.lit(start).cast("date").cast(ts_type))
        if end is not None:
            df = df.filter(F.col(col) < F.date_add(F.lit(end).cast("date"), 1).cast(ts_type))
        return df
    d = F.col(col) if isinstance(field, T.DateType) else F.to_date(col)
    if start is not None:
        df = df.filter(d >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(d <= F.lit(end).cast("date"))
    return df


def filter_selection(df: DataFrame, col: str, values: Sequence[str] | None) -> DataFrame:
    """Keep rows whose value is selected; an empty selection keeps every row."""
    if not values:
        return df
    return df.filter(F.col(col).isin(*values))


def sort_series(df: DataFrame, col: str) -> DataFrame:
    """Sort a day or month series ascending, nulls last."""
    return df.orderBy(F.col(col).asc_nulls_last())


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None, name: str = "rank") -> DataFrame:
    """Number rows 1.. under a total ``order``; with ``k`` keep only the first ``k``.

    With ``k`` the cut is a distributed top-k (each partition keeps its best k)
    before the small ranked remainder is numbered.
    """
    base = df.orderBy(*order).limit(k) if k is not None else df
    return base.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_countries(rbc: DataFrame, selection: Sequence[str] | None = None) -> DataFrame:
    """Selected countries by revenue, highest first, ties by name; no limit."""
    kept = filter_selection(rbc, "pays", selection)
    out = ranked(kept, [F.col("revenue").desc(), F.col("pays").asc()])
    return out.select("rank", "pays", "revenue", "transactions")


def top_products(stats: DataFrame, selection: Sequence[str] | None = None, k: int = 20) -> DataFrame:
    """The ``k`` highest-revenue products among those selected, ties by name."""
    kept = filter_selection(stats, "produit", selection)
    out = ranked(kept, [F.col("revenue").desc(), F.col("produit").asc()], k)
    return out.select("rank", "produit", "revenue", "count")


def recent_transactions(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest purchases (null times last, ties by id descending)."""
    order = [F.col("date_achat").desc_nulls_last(), F.col("id_achat").desc_nulls_last()]
    out = ranked(fact, order, k)
    return out.select("rank", "id_achat", "id_client", "date_achat", "montant", "produit", "pays")


def distinct_values(fact: DataFrame, cols: Sequence[str] = ("pays", "produit")) -> DataFrame:
    """Every distinct non-null value of each column, as (kind, value), in one scan."""
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value")) for c in cols)))
    return fact.select(pairs.alias("p")).select("p.kind", "p.value").filter(F.col("value").isNotNull()).distinct()


def default_selection(sources: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """For each kind, its ``n`` alphabetically first distinct non-null values (code-point order)."""
    parts = []
    for kind, (df, col) in sources.items():
        values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
        top = values.orderBy("value").limit(n)
        parts.append(
            top.select(
                F.lit(kind).alias("kind"),
                F.row_number().over(Window.orderBy("value")).cast("int").alias("rank"),
                "value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_bounds(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """First and last date of the daily table, or of the fact table when the daily table is empty."""
    both = daily.select(F.col("date"), F.lit(0).alias("src")).unionByName(
        fact.select(F.col("date"), F.lit(1).alias("src"))
    )
    has_daily = F.max(F.when(F.col("src") == 0, F.col("date"))).isNotNull()
    return both.agg(
        F.when(has_daily, F.min(F.when(F.col("src") == 0, F.col("date"))))
        .otherwise(F.min(F.when(F.col("src") == 1, F.col("date"))))
        .alias("first_date"),
        F.when(has_daily, F.max(F.when(F.col("src") == 0, F.col("date"))))
        .otherwise(F.max(F.when(F.col("src") == 1, F.col("date"))))
        .alias("last_date"),
    )


def daily_trend(
    fact: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Daily revenue recomputed from facts for a date range, in date order."""
    rows = filter_date_range(fact, "date_achat", start, end)
    daily = rows.groupBy(F.to_date("date_achat").alias("date")).agg(F.sum("montant").alias("revenue"))
    return sort_series(daily.filter(F.col("date").isNotNull()), "date")


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Monthly series with each month as its first-day timestamp, in month order."""
    out = monthly.select("year_month", month_start("year_month").alias("month_start"), "revenue", "pct_change")
    return sort_series(out, "year_month")


def kpi_summary(stored: DataFrame, fact: DataFrame) -> DataFrame:
    """Headline row: the newest stored KPI row, or figures recomputed from facts, plus unique customers.

    Stored rows are ranked by load time, then revenue; the newest one enters the
    plan as a single struct-valued scalar subquery (null when nothing is stored).
    The recomputed mean is sum / row count (0 without rows).
    """
    newest = stored.agg(
        F.max_by(
            F.struct(
                F.col("total_revenue").cast("double").alias("total_revenue"),
                F.col("total_transactions").cast("bigint").alias("total_transactions"),
                F.col("avg_order_value").cast("double").alias("avg_order_value"),
            ),
            F.struct("_written_at", "total_revenue"),
        ).alias("s")
    ).select("s").scalar()
    recomputed = fact.agg(
        F.coalesce(F.sum("montant"), F.lit(0.0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("id_client").alias("unique_customers"),
    ).withColumn("__stored", newest)
    mean = safe_ratio(F.col("total_revenue"), F.col("total_transactions"), F.lit(0.0))
    stored_row = F.col("__stored").isNotNull()
    return recomputed.select(
        F.when(stored_row, F.col("__stored.total_revenue")).otherwise(F.col("total_revenue")).cast("double").alias("total_revenue"),
        F.when(stored_row, F.col("__stored.total_transactions")).otherwise(F.col("total_transactions")).cast("bigint").alias("total_transactions"),
        F.when(stored_row, F.col("__stored.avg_order_value")).otherwise(mean).cast("double").alias("avg_order_value"),
        F.col("unique_customers").cast("bigint"),
    )


def kpi_display(summary: DataFrame, stored: DataFrame, currency: str = " €") -> DataFrame:
    """Headline figures as display text: money with two decimals and a currency, last update time."""
    latest = stored.agg(F.max("_written_at").alias("w")).select("w").scalar()
    return summary.select(
        format_money("total_revenue", currency).alias("revenue_text"),
        format_money("avg_order_value", currency).alias("avg_text"),
        F.col("total_transactions").cast("string").alias("transactions_text"),
        format_timestamp(latest).alias("updated_text"),
    )
