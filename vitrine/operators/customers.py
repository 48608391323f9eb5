"""Customer analysis: value per client, retention of sign-up cohorts, products with common buyers.

Purchases are summed per client before any join, so a client with very many purchases reaches the
joins as one row per product or month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import month_label


def customer_value(clients: DataFrame, purchases: DataFrame, as_of: dt.date) -> DataFrame:
    """Per client: number, sum, mean and dates of the purchases, days since the last, favourite product.

    Clients without purchases have 0 purchases and revenue, and nulls elsewhere.  The favourite is on
    most purchases, the least name in code-point order among equals.
    """
    by_product = purchases.groupBy("id_client", "produit").agg(
        F.count(F.lit(1)).alias("n"), F.sum("montant").alias("sum"), F.min("date_achat").alias("first"), F.max("date_achat").alias("last")
    )
    favourite = F.min(F.when(F.col("produit").isNotNull(), F.struct((-F.col("n")).alias("order"), "produit")))["produit"]
    value = by_product.groupBy("id_client").agg(
        F.sum("n").alias("purchases"), F.sum("sum").alias("revenue"), F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"), favourite.alias("top_product"),
    )
    return clients.select("id_client", "pays").join(value, "id_client", "left").select(
        "id_client",
        "pays",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        (F.col("revenue") / F.col("purchases")).alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
        F.datediff(F.lit(as_of), F.to_date("last_purchase")).alias("days_since_last"),
        "top_product",
    )


def _month_number(ts: str) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def cohort_retention(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per sign-up month and months since then: clients who bought, their share of the cohort, revenue.

    Purchases before the sign-up month have negative months; clients without a sign-up date are left out.
    """
    signed = clients.filter(F.col("date_inscription").isNotNull()).select(
        "id_client", month_label("date_inscription").alias("cohort"), _month_number("date_inscription").alias("start")
    )
    monthly = purchases.groupBy("id_client", _month_number("date_achat").alias("month")).agg(F.sum("montant").alias("sum"))
    active = monthly.join(signed, "id_client").groupBy("cohort", (F.col("month") - F.col("start")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_clients"), F.sum("sum").alias("revenue")
    )
    sizes = signed.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active_clients", "revenue", (F.col("active_clients") / F.col("cohort_size")).alias("retention")
    )


def products_bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of products with common buyers: how many, the buyers of each, and the lift over chance.

    Clients who bought the same set of products are counted together before pairs are formed.
    """
    sets = purchases.filter(F.col("produit").isNotNull()).groupBy("id_client").agg(F.sort_array(F.collect_set("produit")).alias("items"))
    baskets = sets.groupBy("items").agg(F.count(F.lit(1)).alias("clients"))
    each = baskets.select("items", "clients", F.posexplode("items").alias("pos", "product_a"))
    pairs = (
        each.select("product_a", "clients", F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.sum("clients").alias("clients"))
    )
    buyers = each.groupBy(F.col("product_a").alias("product")).agg(F.sum("clients").alias("buyers"))
    everyone = baskets.agg(F.sum("clients").alias("n")).scalar()
    return (
        pairs.join(buyers.select(F.col("product").alias("product_a"), F.col("buyers").alias("buyers_a")), "product_a")
        .join(buyers.select(F.col("product").alias("product_b"), F.col("buyers").alias("buyers_b")), "product_b")
        .select("product_a", "product_b", "clients", "buyers_a", "buyers_b",
                (F.col("clients").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))
    )
