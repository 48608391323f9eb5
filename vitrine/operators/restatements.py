"""How late and corrected lines change daily revenue that earlier runs have published.

All runs are worked out at once from the lines and the run that first saw each of them, instead
of cleaning everything again for every run: amounts are counted per run for the fences, and the few
lines of a purchase id, kept together, tell which of them each run would keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.quantiles import exact_quantiles

_MONEY = "decimal(38,12)"


def fences_by_run(lines: DataFrame, runs: int, k: float) -> DataFrame:
    """One row whose array ``fences`` holds the lower and upper amount that each run keeps; null for a run without lines."""
    counts = lines.groupBy("montant", "first_run").agg(F.count(F.lit(1)).alias("lines"))
    seen = counts.select("montant", "lines", F.explode(F.sequence("first_run", F.lit(runs - 1))).alias("run"))
    q = exact_quantiles(seen, "montant", [0.25, 0.75], ["run"], names=["q1", "q3"], weight_col="lines")
    spread = F.lit(k) * (F.col("q3") - F.col("q1"))
    bounds = q.select("run", F.struct((F.col("q1") - spread).alias("lower"), (F.col("q3") + spread).alias("upper")).alias("bounds"))
    by_run = bounds.agg(F.map_from_entries(F.collect_list(F.struct("run", "bounds"))).alias("m"))
    return by_run.select(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.try_element_at("m", r)).alias("fences"))


def restated_days(lines: DataFrame, runs: int, k: float = 3.0) -> DataFrame:
    """Per run and date: purchases added, removed and changed since the run before, and revenue before and after.

    ``lines`` are complete, non-negative purchase lines with ``first_run``, the first of the ``runs`` runs
    (numbered from 0) that saw them.  A purchase's line at a run is the latest one inside the run's
    fences, ties going to the greatest amount and product.  Only dates that had a purchase in the run before are listed.
    """
    fences = fences_by_run(lines, runs, k).scalar()
    version = ["id_achat", "date_achat", "montant", "produit"]
    versions = lines.groupBy(*version).agg(F.min("first_run").alias("first_run"))
    purchases = versions.groupBy("id_achat").agg(F.collect_list(F.struct(*version[1:], "first_run")).alias("lines")).withColumn("fences", fences)

    def kept(run: Column) -> Column:
        bounds = F.get("fences", run)
        seen = F.filter("lines", lambda v: (v["first_run"] <= run) & v["montant"].between(bounds["lower"], bounds["upper"]))
        best = F.array_max(seen)
        return F.struct(F.to_date(best["date_achat"]).alias("date"), best["montant"].cast(_MONEY).alias("montant"))

    each = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), kept)
    steps = purchases.select(each.alias("kept")).select(F.posexplode("kept").alias("run", "new"), F.get("kept", F.col("run") - 1).alias("old"))
    steps = steps.filter(~F.col("new").eqNullSafe(F.coalesce("old", F.struct(F.lit(None).cast("date").alias("date"), F.lit(None).cast(_MONEY).alias("montant")))))
    old, new = F.col("old"), F.col("new")
    stays = old["date"] == new["date"]
    count = lambda **n: [F.lit(n.get(c, 0)).alias(c) for c in ("added", "removed", "changed")]
    effects = F.array(
        F.when(stays, F.struct(new["date"].alias("date"), *count(changed=1), (new["montant"] - old["montant"]).cast(_MONEY).alias("gain"))),
        F.when(~F.coalesce(stays, F.lit(False)), F.struct(new["date"].alias("date"), *count(added=1), new["montant"].alias("gain"))),
        F.when(~F.coalesce(stays, F.lit(False)), F.struct(old["date"].alias("date"), *count(removed=1), (-old["montant"]).cast(_MONEY).alias("gain"))),
    )
    changes = steps.select("run", F.inline(F.filter(effects, lambda e: e["date"].isNotNull())))
    daily = changes.groupBy("run", "date").agg(*(F.sum(c).alias(c) for c in ("added", "removed", "changed", "gain")))
    # one row per run and date from here on
    before = Window.partitionBy("date").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    revenue = F.coalesce(F.sum("gain").over(before), F.lit(0))
    told = daily.select("*", revenue.alias("before"), F.sum(F.col("added") - F.col("removed")).over(before).alias("purchases"))
    return told.filter(F.col("purchases") > 0).select(
        "run", "date", "added", "removed", "changed", F.col("before").cast("double").alias("revenue_before"),
        (F.col("before") + F.col("gain")).cast("double").alias("revenue_after"),
    )
