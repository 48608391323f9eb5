"""Plan shape and properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from vitrine.plans import jobs, retail


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ROW_LEVEL_JOBS = [
    jobs.silver_purchases,
    jobs.fact_purchases,
    jobs.kpis,
    jobs.stats_by_product,
    jobs.quartiles,
    jobs.recent_transactions,
    jobs.purchase_rejects,
    jobs.dashboard_render,
    jobs.unpack_payloads,
    jobs.freshness_report,
]


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf(spark, tables, job):
    text = plan(job(spark, tables("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_latest_version_is_cut_before_the_shuffle(spark, tables):
    text = plan(retail.silver_purchases(jobs.raw_purchases(spark, tables("sf0.001"))))
    assert text.count("WindowGroupLimit") >= 2


LAZY_PLANS = {
    "fact_purchases": lambda spark, root: retail.build_gold(
        retail.silver_clients(jobs.raw_clients(spark, root)), retail.silver_purchases(jobs.raw_purchases(spark, root))
    )["fact_purchases"],
    "silver_clients": lambda spark, root: retail.silver_clients(jobs.raw_clients(spark, root)),
    "quartiles": lambda spark, root: jobs.quartiles(spark, root),
    "purchase_rejects": lambda spark, root: retail.purchase_rejects(jobs.raw_purchases(spark, root)),
}


@pytest.mark.parametrize("name", sorted(LAZY_PLANS))
def test_no_unpartitioned_window_over_rows(spark, tables, name):
    df = LAZY_PLANS[name](spark, tables("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows and all(spec.strip() for spec in windows)


def test_served_reads_prune_columns(spark, tables):
    text = plan(jobs.latest_write(spark, tables("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(s == "_written_at:timestamp_ntz" for s in schemas)


def test_silver_does_not_depend_on_partitioning(spark, tables):
    raw = jobs.read(spark, tables("sf0.001"), "raw_purchases")
    a = retail.silver_purchases(raw.repartition(1)).collect()
    b = retail.silver_purchases(raw.repartition(7, "line_no")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_keys_unique_and_revenue_reconciles(spark, tables):
    root = tables("sf0.01")
    g = jobs.gold(spark, root)
    assert g["fact_purchases"].groupBy("id_achat").count().filter("count > 1").count() == 0
    assert g["dim_client"].groupBy("id_client").count().filter("count > 1").count() == 0
    rec = {r["source"]: r for r in jobs.revenue_reconciliation(spark, root).collect()}
    assert abs(rec["agg_daily"]["gap"]) < 1e-3 and abs(rec["agg_monthly"]["gap"]) < 1e-3
    fact = g["fact_purchases"]
    null_country = fact.filter("pays is null").agg(F.coalesce(F.sum("montant"), F.lit(0.0))).collect()[0][0]
    assert rec["revenue_by_country"]["gap"] == pytest.approx(null_country, abs=1e-3)


def test_approximate_results_within_bounds(spark, tables):
    root = tables("sf0.01")
    silver = retail.silver_purchases(jobs.raw_purchases(spark, root))
    amounts = sorted(r[0] for r in silver.select("montant").collect())
    n = len(amounts)
    q = jobs.approx_quartiles(spark, root).collect()[0]
    for p, v in zip((0.25, 0.5, 0.75), (q["q1"], q["q2"], q["q3"])):
        below = sum(1 for a in amounts if a < v)
        at_or_below = sum(1 for a in amounts if a <= v)
        assert v in amounts and below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n

    fact = jobs.fact(spark, root)
    exact = {r[0]: (r[1], r[2]) for r in fact.filter("pays is not null and id_client is not null").groupBy("pays").agg(F.count_distinct("id_client"), F.count("*")).collect()}
    for r in jobs.approx_unique_customers(spark, root).collect():
        distinct, transactions = exact[r["pays"]]
        if distinct < 100:
            assert r["customers"] == distinct
        assert abs(r["customers"] - distinct) <= 0.05 * distinct
        assert r["customers"] <= 1.05 * transactions

    medians = {r["produit"]: r["median"] for r in jobs.approx_median_by_product(spark, root).collect()}
    per_product = {}
    for r in fact.filter("produit is not null").select("produit", "montant").collect():
        per_product.setdefault(r[0], []).append(r[1])
    for prod, values in per_product.items():
        m = len(values)
        v = medians[prod]
        assert sum(1 for a in values if a < v) <= 0.51 * m and sum(1 for a in values if a <= v) >= 0.49 * m


def test_parsers_run_once_and_small_scans_are_spread(spark, tables):
    from vitrine.functions.parsing import NUMBER_PATTERN
    from vitrine.operators.cleaning import evaluate_once, spread

    raw = jobs.read(spark, tables("sf0.001"), "raw_purchases")
    assert raw.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    assert spread(raw).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    kept = retail.non_negative_purchases(raw)
    text = kept._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline" in text
    once = evaluate_once(raw.select(F.col("montant").rlike(NUMBER_PATTERN).alias("ok"))).filter("ok")
    assert once._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_parsing_code_is_short_enough_to_be_compiled(spark, tables):
    # the JVM runs methods of more than 8000 bytes uncompiled, many times slower
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    for parsed in (retail.parse_purchases(jobs.read(spark, tables("sf0.001"), "raw_purchases")), retail.parse_clients(jobs.raw_clients(spark, tables("sf0.001")))):
        code = debug.codegenString(parsed._jdf.queryExecution().executedPlan())
        assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", code))


def test_silver_works_out_the_fences_once(spark, tables, tmp_path):
    raw = jobs.raw_purchases(spark, tables("sf0.001"))
    retail.store_silver(spark, raw, str(tmp_path), "achats")
    stored = spark.read.parquet(f"{tmp_path}/fences/achats/v=000000").collect()
    assert stored == retail.purchase_fences(raw).collect()
