"""Star-schema builders: client dimension, date dimension and the purchase fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import calendar_parts
from vitrine.functions.money import exact_sum
from vitrine.functions.text import strip_text
from vitrine.operators.cleaning import dedup_first

DIM_CLIENT_COLUMNS = ["id_client", "nom", "email", "pays", "date_inscription"]
FACT_COLUMNS = ["id_achat", "id_client", "date_achat", "montant", "produit", "pays", "date"]


def enrich_left(
    fact: DataFrame, dim: DataFrame, on: str, cols: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Many-to-one left join that adds ``cols`` of ``dim``; unmatched rows keep nulls.

    Spark chooses the strategy: a broadcast of ``dim`` when its measured size is
    under the broadcast threshold (checked again at run time by adaptive
    execution), else a sort-merge join whose skewed partitions adaptive
    execution splits.  ``null_safe`` makes null keys match each other.
    """
    right = dim.select(on, *cols)
    if not null_safe:
        return fact.join(right, on, "left")
    r = right.withColumnRenamed(on, "__dim_key")
    joined = fact.join(r, fact[on].eqNullSafe(r["__dim_key"]), "left")
    return joined.drop("__dim_key")


def dim_client(clients: DataFrame) -> DataFrame:
    """One row per client id: the first row after sorting by sign-up time, nulls last."""
    first = dedup_first(
        clients.filter(F.col("id_client").isNotNull()),
        ["id_client"],
        "date_inscription",
        [F.col("nom").asc_nulls_last(), F.col("email").asc_nulls_last(), F.col("pays").asc_nulls_last()],
    )
    return first.select(*DIM_CLIENT_COLUMNS)


def dim_date(purchases: DataFrame, ts: str = "date_achat") -> DataFrame:
    """One row per calendar date that has a purchase, with day, ISO week, month and year."""
    dates = purchases.select(F.to_date(ts).alias("date")).filter(F.col("date").isNotNull()).distinct()
    parts = calendar_parts("date")
    return dates.select(*(parts[k].alias(k) for k in ("date", "day", "week", "month", "year")))


def dim_product(purchases: DataFrame) -> DataFrame:
    """One row per spelling of a product, with its purchases, revenue and the product's main spelling.

    Spellings that differ only in case or surrounding white space are one product; the one on the
    most purchases is the main one, and of equals the first in code-point order.
    """
    spellings = purchases.filter(F.col("produit").isNotNull()).groupBy("produit").agg(
        F.count(F.lit(1)).alias("transactions"), exact_sum("montant").alias("revenue")
    )
    same = Window.partitionBy(F.lower(strip_text("produit"))).orderBy(F.col("transactions").desc(), "produit")
    return spellings.select("produit", F.first("produit").over(same).alias("product"), "transactions", "revenue")


def fact_purchases(purchases: DataFrame, dim: DataFrame) -> DataFrame:
    """Each purchase with its client's country and calendar date."""
    enriched = enrich_left(purchases, dim, "id_client", ["pays"])
    return enriched.withColumn("date", F.to_date("date_achat")).select(*FACT_COLUMNS)


def dated_purchases(purchases: DataFrame) -> DataFrame:
    """Each purchase with its calendar date, for figures that need no client."""
    return purchases.withColumn("date", F.to_date("date_achat"))


def orphans(fact: DataFrame, dim: DataFrame, key: str = "id_client") -> DataFrame:
    """Fact rows whose key matches no dimension row (an anti join)."""
    return fact.join(dim.select(key), key, "left_anti")
