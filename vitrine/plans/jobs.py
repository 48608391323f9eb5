"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per name (``raw_clients.parquet``,
``raw_purchases.parquet``, ``served_dim_client.parquet``, ``served_kpis.parquet``,
``api_payloads.parquet``).  Read-only jobs return a lazy DataFrame; jobs that
store tables write under a folder of the session's checkpoint folder (see
:func:`vitrine.session.job_folder`) and return what they stored, read back.

Gold and reporting jobs read the silver tables of their input, which are
cleaned and stored once per distinct set of input files (:func:`stored_silver`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.money import exact_sum
from vitrine.functions.parsing import parse_id, parse_number, parse_timestamp
from vitrine.functions.text import COUNTRY_FIXES, NA_TOKENS, map_values, na_to_null, normalize_email, strip_text
from vitrine.operators import customers, metrics, modeling, reports
from vitrine.operators.cleaning import drop_blank_rows, filter_iqr, keep_first, spread
from vitrine.operators.cleaning import drop_missing as _drop_missing, filter_non_negative as _non_negative
from vitrine.operators.history import keep_history, open_history
from vitrine.operators.inference import infer_types
from vitrine.operators.payloads import freshness_report as _freshness, payload_meta as _payload_meta, unpack_payloads as _unpack
from vitrine.operators.quality import duplicate_counts, lateness_by_file, latest_write as _latest_write, reasons_by_file
from vitrine.operators.serving import (
    KEY,
    WRITTEN_AT,
    api_answer,
    find_key,
    prepare_serving as _prepare,
    read_served as _read_served,
    rows_to_json as _rows_to_json,
    stamp_load_time,
    upsert_summary as _upsert_summary,
    field_drift,
)
from vitrine.plans import retail
from vitrine.session import ensure_checkpoint_dir, job_folder, workspace
from vitrine.sources import fs
from vitrine.sources.buckets import BucketedTable
from vitrine.sources.store import ServingStore
from vitrine.sources.tables import read_csv, read_latest, scan_report, side_by_side, store, write_csv, write_version

# Run parameters of the reporting and publishing jobs.
LOAD_TIME = dt.datetime(2027, 1, 2, 2, 0, 0)
API_TIME = dt.datetime(2027, 1, 2, 2, 0, 5)
FRESHNESS_AS_OF = dt.datetime(2027, 1, 6, 0, 0, 0)
TREND_START = dt.date(2026, 11, 1)
TREND_END = dt.date(2026, 11, 30)
#: Version of the cleaning rules; raise it when they change, so that stored results are built anew.
CLEANING_RULES = 3
SCAN_NAMES = ["raw_clients", "raw_purchases", "served_dim_client", "served_kpis", "api_payloads", "stock"]
COUNTRY_ROW = "pays string, revenue double, transactions bigint"
MONTH_ROW = "year_month string, revenue double, revenue_prev double, pct_change double"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_clients(spark: SparkSession, root: str) -> DataFrame:
    """Landed client lines, spread over the cores when the files give few splits."""
    return spread(read(spark, root, "raw_clients"))


def raw_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Landed purchase lines, spread over the cores when the files give few splits."""
    return spread(read(spark, root, "raw_purchases"))


def silver_lake(spark: SparkSession, root: str, table: str) -> str:
    """Folder with the silver step's outputs for one input table ('clients' or 'achats') under ``root``, built once.

    The silver step (silver table, quarantine, stage audit, null profile) is
    written under the session workspace in a folder keyed by a fingerprint of the
    raw input files, so later jobs read the stored outputs instead of re-running
    the cleaning plan, and changed input files get a new folder.
    """
    raw, name = (raw_clients, "raw_clients") if table == "clients" else (raw_purchases, "raw_purchases")
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/vitrine/silver-by-input"
    key = f"{table}-rules-{CLEANING_RULES}-{fs.fingerprint(spark, [f'{root.rstrip("/")}/{name}.parquet'])}"
    for folder in fs.list_dirs(spark, base):
        if folder.startswith(key) and fs.exists(spark, f"{base}/{folder}/_COMPLETE"):
            return f"{base}/{folder}"
    lake = f"{base}/{key}-{uuid.uuid4().hex[:8]}"
    retail.store_silver(spark, raw(spark, root), lake, table)
    fs.touch(spark, f"{lake}/_COMPLETE")
    return lake


def silver(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored silver clients ('clients') or purchases ('achats') of the inputs under ``root``."""
    return read_latest(spark, f"{silver_lake(spark, root, table)}/silver/{table}")


def stored_silver(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored silver clients and purchases of the inputs under ``root``."""
    clients, purchases = side_by_side([partial(silver, spark, root, table) for table in ("clients", "achats")])
    return clients, purchases


def gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight gold tables, planned lazily over the stored silver tables."""
    return retail.build_gold(*stored_silver(spark, root), clients_unique=True)


def fact(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["fact_purchases"]


def sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean purchases with their calendar date, without the client join of the fact table."""
    return modeling.dated_purchases(silver(spark, root, "achats"))


# ---------------------------------------------------------------- cell parsing
def scan_na_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Purchase cells with the standard missing-value tokens turned into null."""
    raw = raw_purchases(spark, root)
    return raw.select("source_file", "line_no", *(na_to_null(c).alias(c) for c in retail.PURCHASE_COLUMNS))


def strip_names(spark: SparkSession, root: str) -> DataFrame:
    """Client names without surrounding Unicode white space."""
    return raw_clients(spark, root).select("source_file", "line_no", strip_text("nom").alias("nom"))


def normalize_emails(spark: SparkSession, root: str) -> DataFrame:
    """Client emails stripped and lower-cased."""
    return raw_clients(spark, root).select("source_file", "line_no", normalize_email("email").alias("email"))


def map_countries(spark: SparkSession, root: str) -> DataFrame:
    """Client countries stripped, with the two variant spellings fixed."""
    pays = map_values(strip_text("pays"), COUNTRY_FIXES)
    return raw_clients(spark, root).select("source_file", "line_no", pays.alias("pays"))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Purchase times parsed leniently."""
    return raw_purchases(spark, root).select("source_file", "line_no", parse_timestamp("date_achat").alias("date_achat"))


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Purchase amounts parsed leniently."""
    return raw_purchases(spark, root).select("source_file", "line_no", parse_number("montant").alias("montant"))


def parse_ids(spark: SparkSession, root: str) -> DataFrame:
    """Purchase and client ids parsed leniently (7.0 is 7)."""
    raw = raw_purchases(spark, root)
    return raw.select("source_file", "line_no", parse_id("id_achat").alias("id_achat"), parse_id("id_client").alias("id_client"))


def coerce_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines with columns cast by their names."""
    from vitrine.operators.serving import coerce_by_name as coerce

    return coerce(raw_purchases(spark, root))


def infer_csv_types(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type of each landed text column."""
    c = infer_types(raw_clients(spark, root), "raw_clients", retail.CLIENT_COLUMNS)
    p = infer_types(raw_purchases(spark, root), "raw_purchases", retail.PURCHASE_COLUMNS)
    return c.unionByName(p)


# ---------------------------------------------------------------- cleaning stages
def parsed_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Landed purchase lines as parsed by the silver step (stored once per input)."""
    parsed = read_latest(spark, f"{silver_lake(spark, root, 'achats')}/parsed/achats")
    return parsed.select("source_file", "line_no", "id_achat", "id_client", "date_achat", "montant", "produit")


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Parsed purchase lines with ids, time and amount present."""
    return _drop_missing(parsed_purchases(spark, root), ["id_achat", "id_client", "date_achat", "montant"])


def drop_blank(spark: SparkSession, root: str) -> DataFrame:
    """Client lines that are not empty in every data column."""
    return drop_blank_rows(raw_clients(spark, root), retail.CLIENT_COLUMNS, NA_TOKENS)


def filter_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Complete purchase lines with a non-negative amount."""
    return _non_negative(drop_missing(spark, root), "montant")


def outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """The 3-IQR amount fences and the lines below, inside and above them."""
    return retail.fence_counts_of(filter_non_negative(spark, root))


def within_fences(spark: SparkSession, root: str) -> DataFrame:
    """Complete non-negative purchase lines inside the 3-IQR fences, before deduplication."""
    return filter_iqr(filter_non_negative(spark, root), "montant")


def distinct_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct purchase lines over the five data cells."""
    return raw_purchases(spark, root).select(*retail.PURCHASE_COLUMNS).distinct()


def latest_per_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Newest line per purchase id (an undated line counts as newest), from the stored parsed lines."""
    rows = parsed_purchases(spark, root).select("id_achat", "date_achat", "montant", "source_file", "line_no")
    order = [F.col("date_achat").desc_nulls_first(), F.col("source_file").desc(), F.col("line_no").desc()]
    return keep_first(rows.filter(F.col("id_achat").isNotNull()), ["id_achat"], order)


def first_per_client(spark: SparkSession, root: str) -> DataFrame:
    """First line per client id in ascending sign-up order, undated last, from the stored parsed lines."""
    parsed = read_latest(spark, f"{silver_lake(spark, root, 'clients')}/parsed/clients")
    rows = parsed.select("id_client", "date_inscription", "source_file", "line_no").filter(F.col("id_client").isNotNull())
    order = [F.col("date_inscription").asc_nulls_last(), F.col("source_file").asc(), F.col("line_no").asc()]
    return keep_first(rows, ["id_client"], order)


def clean_generic(spark: SparkSession, root: str) -> DataFrame:
    """Client lines through the generic cleaner (no blank lines, no exact repeats)."""
    return retail.clean_generic(raw_clients(spark, root), retail.CLIENT_COLUMNS)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of both silver tables, as stored by the silver step."""
    stored_silver(spark, root)
    profiles = [read_latest(spark, f"{silver_lake(spark, root, t)}/silver/_null_profile_{t}") for t in ("clients", "achats")]
    return profiles[0].unionByName(profiles[1])


def row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after each purchase cleaning stage, as stored by the silver step."""
    return read_latest(spark, f"{silver_lake(spark, root, 'achats')}/silver/_audit_achats")


def purchase_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dropped purchase lines with their reason, from the quarantine table of the silver step."""
    return read_latest(spark, f"{silver_lake(spark, root, 'achats')}/quarantine/achats").select("source_file", "line_no", "reason")


def client_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dropped client lines with their reason, from the quarantine table of the silver step."""
    return read_latest(spark, f"{silver_lake(spark, root, 'clients')}/quarantine/clients").select("source_file", "line_no", "reason")


def late_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed purchase file: lines, dated lines, lines 2+ days after their purchase time, worst lateness."""
    raw = raw_purchases(spark, root).select("source_file", parse_timestamp("date_achat").alias("date_achat"))
    return lateness_by_file(raw, "date_achat")


def quarantine_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected purchase and client lines per landed file and reason."""
    stored_silver(spark, root)
    rejects = [read_latest(spark, f"{silver_lake(spark, root, t)}/quarantine/{t}").select("source_file", "reason") for t in ("achats", "clients")]
    return reasons_by_file(rejects[0].unionByName(rejects[1]))


def route_source_files(spark: SparkSession, root: str) -> DataFrame:
    """The cleaner picked for each landed file from its name."""
    names = raw_clients(spark, root).select("source_file").unionByName(raw_purchases(spark, root).select("source_file")).distinct()
    return names.select("source_file", retail.cleaner_for(F.col("source_file")).alias("cleaner"))


# ---------------------------------------------------------------- layers
def silver_clients(spark: SparkSession, root: str) -> DataFrame:
    """Store the silver clients table (with quarantine, audit and null profile) and return it."""
    silver, _, _ = retail.store_silver(spark, raw_clients(spark, root), job_folder(spark, "silver-clients", root), "clients")
    return silver


def silver_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Store the silver purchases table (with quarantine, audit and null profile) and return it."""
    silver, _, _ = retail.store_silver(spark, raw_purchases(spark, root), job_folder(spark, "silver-achats", root), "achats")
    return silver


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land both raw tables in bronze; lines per landed file."""
    return retail.run_bronze(spark, raw_clients(spark, root), raw_purchases(spark, root), job_folder(spark, "bronze", root))


def run_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean and store both silver tables; rows removed per table."""
    return retail.run_silver(spark, raw_clients(spark, root), raw_purchases(spark, root), job_folder(spark, "silver", root))


def run_gold(spark: SparkSession, root: str) -> DataFrame:
    """Store the eight gold tables; rows per table."""
    clients, purchases = stored_silver(spark, root)
    return retail.run_gold(spark, clients, purchases, job_folder(spark, "gold", root), clients_unique=True)


def _seeded_store(spark: SparkSession, root: str, lake: str) -> ServingStore:
    collections = ServingStore(spark, f"{lake}/serving")
    collections.seed_keyed("served_dim_client", read(spark, root, "served_dim_client"))
    collections.seed_unkeyed("served_kpis", read(spark, root, "served_kpis"))
    return collections


def publish_serving(spark: SparkSession, root: str) -> DataFrame:
    """Publish the gold tables to serving (upsert keyed, append the rest); one row per table."""
    lake = workspace(spark, "publish")
    retail.run_gold(spark, *stored_silver(spark, root), lake, clients_unique=True).collect()
    tables, _ = retail.read_gold(spark, lake)
    collections = _seeded_store(spark, root, lake)
    report = retail.publish(spark, tables, collections, LOAD_TIME, "run-20270102T020000")
    return spark.read.parquet(write_version(report, f"{lake}/_publish_report"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver, gold and publish in order; the run's KPI row.

    The lake folder belongs to the input files, so a run that stopped is resumed when it is started again.
    """
    names = ("raw_clients", "raw_purchases", "served_dim_client", "served_kpis")
    key = fs.fingerprint(spark, [f"{root.rstrip('/')}/{name}.parquet" for name in names])
    lake = f"{ensure_checkpoint_dir(spark).rstrip('/')}/vitrine/refresh-rules-{CLEANING_RULES}-{key}"
    served = {"served_dim_client": read(spark, root, "served_dim_client"), "served_kpis": read(spark, root, "served_kpis")}
    return retail.full_refresh(spark, raw_clients(spark, root), raw_purchases(spark, root), lake, LOAD_TIME, served)


def export_gold_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the gold tables as header CSV datasets; data lines per table."""
    lake = job_folder(spark, "export", root)
    tables = gold(spark, root)
    parts = []
    for name in retail.GOLD_TABLES:
        path = write_csv(tables[name], f"{lake}/csv/{name}")
        back = read_csv(spark, path, tables[name].schema)
        parts.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- gold tables
def dim_client(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["dim_client"]


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["dim_date"]


def fact_purchases(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["fact_purchases"]


def agg_daily(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["agg_daily"]


def agg_monthly(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["agg_monthly"]


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The spellings of every product with its main spelling, stored beside the gold tables."""
    products = modeling.dim_product(silver(spark, root, "achats"))
    return store(products, f"{job_folder(spark, 'gold', root)}/gold/dim_product")


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["revenue_by_country"]


def stats_by_product(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["stats_by_product"]


def kpis(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)["kpis"]


def orphan_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Clean purchases whose client id matches no client."""
    g = gold(spark, root)
    return modeling.orphans(g["fact_purchases"], g["dim_client"]).select("id_achat", "id_client", "date_achat", "montant")


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each aggregate against the KPI total, with the gap."""
    g = gold(spark, root)
    total = g["kpis"].select("total_revenue").scalar()
    parts = [
        g[name].agg(F.coalesce(exact_sum("revenue"), F.lit(0.0)).alias("revenue")).select(F.lit(name).alias("source"), "revenue")
        for name in ("agg_daily", "agg_monthly", "revenue_by_country", "stats_by_product")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "revenue", total.alias("kpi_revenue"), (total - F.col("revenue")).alias("gap"))


def monthly_growth_by_country(spark: SparkSession, root: str) -> DataFrame:
    f = fact(spark, root).filter(F.col("pays").isNotNull())
    return metrics.monthly_growth(metrics.monthly_revenue(f, group_cols=["pays"]), ["pays"])


def monthly_growth_by_product(spark: SparkSession, root: str) -> DataFrame:
    f = sales(spark, root).filter(F.col("produit").isNotNull())
    return metrics.monthly_growth(metrics.monthly_revenue(f, group_cols=["produit"]), ["produit"])


def quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact amount quartiles per product."""
    return metrics.quartiles_by(sales(spark, root), "produit")


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_quartiles(silver(spark, root, "achats"))


def approx_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_distinct_by(fact(spark, root), "pays", "id_client")


def approx_median_by_product(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_median_by(sales(spark, root), "produit")


# ---------------------------------------------------------------- customers
def customer_value(spark: SparkSession, root: str) -> DataFrame:
    """What each client is worth: purchases, revenue, recency and favourite product."""
    return customers.customer_value(dim_client(spark, root), silver(spark, root, "achats"), LOAD_TIME.date())


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many clients of each sign-up month buy in each month before or after it."""
    return customers.cohort_retention(dim_client(spark, root), silver(spark, root, "achats"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that the same clients buy."""
    return customers.products_bought_together(silver(spark, root, "achats"))


# ---------------------------------------------------------------- dashboard
def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(read(spark, root, "served_kpis"), sales(spark, root))


def kpi_display(spark: SparkSession, root: str) -> DataFrame:
    stored = read(spark, root, "served_kpis")
    return reports.kpi_display(reports.kpi_summary(stored, sales(spark, root)), stored)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_trend(sales(spark, root), TREND_START, TREND_END)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(gold(spark, root)["agg_monthly"])


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_countries(gold(spark, root)["revenue_by_country"], [])


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(gold(spark, root)["stats_by_product"], [], 20)


def recent_transactions(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_transactions(fact(spark, root), 100)


def default_selection(spark: SparkSession, root: str) -> DataFrame:
    g = gold(spark, root)
    return reports.default_selection({"pays": (g["revenue_by_country"], "pays"), "produit": (g["stats_by_product"], "produit")}, 5)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_bounds(gold(spark, root)["agg_daily"], sales(spark, root))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_values(fact(spark, root))


def dashboard_render(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard panel in one run: (panel, rank, row as JSON).

    Panels: headline, freshness, daily trend over the whole date range, monthly
    trend, top countries and products for the default selection, and recent
    transactions.  Each panel row is kept as its own output row.
    """
    g = gold(spark, root)
    stored = read(spark, root, "served_kpis")
    f = g["fact_purchases"]
    selection = reports.default_selection({"pays": (g["revenue_by_country"], "pays"), "produit": (g["stats_by_product"], "produit")}, 5)
    chosen_countries = g["revenue_by_country"].join(selection.filter("kind = 'pays'").select(F.col("value").alias("pays")), "pays", "left_semi")
    chosen_products = g["stats_by_product"].join(selection.filter("kind = 'produit'").select(F.col("value").alias("produit")), "produit", "left_semi")
    panels = {
        "kpis": (reports.kpi_display(reports.kpi_summary(stored, f), stored), ["revenue_text"]),
        "freshness": (_freshness(read(spark, root, "api_payloads"), FRESHNESS_AS_OF), ["endpoint"]),
        "daily_trend": (reports.daily_trend(f), ["date"]),
        "monthly_trend": (reports.monthly_trend(g["agg_monthly"]), ["year_month"]),
        "top_countries": (reports.top_countries(chosen_countries), ["rank"]),
        "top_products": (reports.top_products(chosen_products), ["rank"]),
        "recent_transactions": (reports.recent_transactions(f, 100), ["rank"]),
    }
    out = None
    for name, (df, order) in panels.items():
        body = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
        part = df.select(
            F.lit(name).alias("panel"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            body.alias("row_json"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- serving
def _client_batch(spark: SparkSession, root: str) -> DataFrame:
    batch, _ = _prepare(dim_client(spark, root))
    return batch


def promote_key(spark: SparkSession, root: str) -> DataFrame:
    """Serving key of each gold table, from its column names."""
    rows = []
    for name, df in gold(spark, root).items():
        source = find_key(df.columns)
        cols = ["_id" if c == source else c for c in df.columns]
        rows.append((name, source, cols))
    return spark.createDataFrame(rows, "table_name string, key_source string, columns array<string>")


def prepare_serving(spark: SparkSession, root: str) -> DataFrame:
    """The fact table ready to serve."""
    prepared, _ = _prepare(fact(spark, root))
    return prepared


def upsert_dim_client(spark: SparkSession, root: str) -> DataFrame:
    """The client dimension merged into the keyed serving collection, as a new version of the buckets that it touches."""
    served = read(spark, root, "served_dim_client")
    collection = BucketedTable(spark, f"{workspace(spark, 'upsert')}/served_dim_client", buckets=8)
    collection.seed(served)
    merged = collection.merge(_client_batch(spark, root), LOAD_TIME)
    return (served.limit(0) if merged is None else merged).select(served.columns)


def client_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every served client, with the times they were valid, after merging this run's clients."""
    fields = ["nom", "email", "pays", "date_inscription"]
    served = open_history(read(spark, root, "served_dim_client"), WRITTEN_AT)
    history = keep_history(served, _client_batch(spark, root), LOAD_TIME, KEY, fields)
    return store(history, f"{job_folder(spark, 'client-history', root)}/dim_client_history")


def upsert_summary(spark: SparkSession, root: str) -> DataFrame:
    return _upsert_summary(read(spark, root, "served_dim_client"), _client_batch(spark, root))


def served_dim_client_drift(spark: SparkSession, root: str) -> DataFrame:
    """Client ids whose served row differs from the current client dimension, one row per changed field."""
    return field_drift(read(spark, root, "served_dim_client"), _client_batch(spark, root))


def append_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The unkeyed serving collection with this run's KPI row; only that row is written."""
    collections = ServingStore(spark, f"{workspace(spark, 'append')}/serving")
    batch, _ = _prepare(kpis(spark, root))
    added = collections.append("served_kpis", stamp_load_time(batch, LOAD_TIME), batch_id="run-20270102T020000")
    return read(spark, root, "served_kpis").unionByName(added, allowMissingColumns=True)


def read_served(spark: SparkSession, root: str) -> DataFrame:
    return _read_served(read(spark, root, "served_dim_client"))


def rows_to_json(spark: SparkSession, root: str) -> DataFrame:
    return _rows_to_json(read(spark, root, "served_dim_client"))


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    """What the API answers for the stored collections: their documents, and the newest write with the response time.

    Each endpoint is also exported as JSON Lines, with its metadata in a file beside them.
    """
    answers = []
    for endpoint, collection in (("dim_client", "served_dim_client"), ("kpis", "served_kpis")):
        data, meta = api_answer(read(spark, root, collection), API_TIME)
        folder = f"{job_folder(spark, 'api', root)}/{endpoint}"
        for part, rows in (("data", data), ("meta", meta)):
            lines = spark.read.text(write_version(rows, f"{folder}/{part}", "text"))
            answers.append(lines.select(F.lit(f"/{endpoint}").alias("endpoint"), F.lit(part).alias("part"), F.col("value").alias("json")))
    return reduce(DataFrame.unionByName, answers)


def latest_write(spark: SparkSession, root: str) -> DataFrame:
    return _latest_write({"served_dim_client": read(spark, root, "served_dim_client"), "served_kpis": read(spark, root, "served_kpis")})


def served_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_counts({"served_kpis": read(spark, root, "served_kpis"), "served_dim_client": read(spark, root, "served_dim_client")})


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    return scan_report(spark, root, SCAN_NAMES)


# ---------------------------------------------------------------- captured responses
def unpack_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _unpack(read(spark, root, "api_payloads"), COUNTRY_ROW, "/revenue_by_country")


def unpack_monthly_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _unpack(read(spark, root, "api_payloads"), MONTH_ROW, "/agg_monthly")


def payload_meta(spark: SparkSession, root: str) -> DataFrame:
    return _payload_meta(read(spark, root, "api_payloads"))


def freshness_report(spark: SparkSession, root: str) -> DataFrame:
    return _freshness(read(spark, root, "api_payloads"), FRESHNESS_AS_OF)
