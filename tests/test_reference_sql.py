"""Every job with reference SQL gives the same rows as the SQL, on clean and on odd data."""

import pytest

from tests.compare import assert_same, duck_rows
from vitrine.plans import jobs
from vitrine.plans.reference_sql import reference_sql

JOBS = {
    "scan_na_tokens": jobs.scan_na_tokens,
    "strip_text": jobs.strip_names,
    "normalize_email": jobs.normalize_emails,
    "map_countries": jobs.map_countries,
    "parse_timestamps": jobs.parse_timestamps,
    "parse_amounts": jobs.parse_amounts,
    "parse_ids": jobs.parse_ids,
    "coerce_by_name": jobs.coerce_by_name,
    "drop_missing": jobs.drop_missing,
    "drop_blank_rows": jobs.drop_blank,
    "filter_non_negative": jobs.filter_non_negative,
    "kpi_summary": jobs.kpi_summary,
    "kpi_display": jobs.kpi_display,
    "daily_trend": jobs.daily_trend,
    "monthly_trend": jobs.monthly_trend,
    "top_countries": jobs.top_countries,
    "top_products": jobs.top_products,
    "recent_transactions": jobs.recent_transactions,
    "default_selection": jobs.default_selection,
    "date_bounds": jobs.date_bounds,
    "distinct_values": jobs.distinct_values,
    "monthly_growth_by_country": jobs.monthly_growth_by_country,
    "monthly_growth_by_product": jobs.monthly_growth_by_product,
    "quartiles": jobs.quartiles,
    "outlier_fences": jobs.outlier_fences,
    "filter_iqr": jobs.within_fences,
    "distinct_rows": jobs.distinct_purchase_lines,
    "dedup_latest": jobs.latest_per_purchase,
    "dedup_first": jobs.first_per_client,
    "clean_generic": jobs.clean_generic,
    "null_profile": jobs.null_profile,
    "row_audit": jobs.row_audit,
    "purchase_rejects": jobs.purchase_rejects,
    "client_rejects": jobs.client_rejects,
    "dim_client": jobs.dim_client,
    "dim_date": jobs.dim_date,
    "fact_purchases": jobs.fact_purchases,
    "agg_daily": jobs.agg_daily,
    "agg_monthly": jobs.agg_monthly,
    "revenue_by_country": jobs.revenue_by_country,
    "stats_by_product": jobs.stats_by_product,
    "kpis": jobs.kpis,
    "orphan_purchases": jobs.orphan_purchases,
    "revenue_reconciliation": jobs.revenue_reconciliation,
    "land_bronze": jobs.land_bronze,
    "route_source_files": jobs.route_source_files,
    "silver_clients": jobs.silver_clients,
    "silver_purchases": jobs.silver_purchases,
    "run_silver": jobs.run_silver,
    "run_gold": jobs.run_gold,
    "publish_serving": jobs.publish_serving,
    "full_refresh": jobs.full_refresh,
    "export_gold_csv": jobs.export_gold_csv,
    "upsert_dim_client": jobs.upsert_dim_client,
    "client_history": jobs.client_history,
    "dim_product": jobs.dim_product,
    "api_responses": jobs.api_responses,
    "append_kpis": jobs.append_kpis,
    "promote_key": jobs.promote_key,
    "prepare_serving": jobs.prepare_serving,
    "read_served": jobs.read_served,
    "unpack_payloads": jobs.unpack_payloads,
    "payload_meta": jobs.payload_meta,
    "freshness_report": jobs.freshness_report,
    "latest_write": jobs.latest_write,
    "rows_to_json": jobs.rows_to_json,
    "upsert_summary": jobs.upsert_summary,
    "unpack_monthly_payloads": jobs.unpack_monthly_payloads,
    "served_duplicates": jobs.served_duplicates,
    "scan_tables": jobs.scan_tables,
    "infer_csv_types": jobs.infer_csv_types,
    "late_lines_report": jobs.late_lines_report,
    "quarantine_by_file": jobs.quarantine_by_file,
    "served_dim_client_drift": jobs.served_dim_client_drift,
    "customer_value": jobs.customer_value,
    "cohort_retention": jobs.cohort_retention,
    "products_bought_together": jobs.products_bought_together,
}
JSON_COLUMNS = {"api_responses": ("json",), "rows_to_json": ("json",)}
SQL = reference_sql()
NAMES = sorted(n for n in SQL if n in JOBS)


def test_every_library_sql_has_a_job():
    missing = sorted(n for n in SQL if n not in JOBS and not n.startswith("stream_"))
    assert missing == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name, folder):
    root = tables(folder)
    df = JOBS[name](spark, root)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(root, SQL[name])
    assert_same(df.columns, rows, cols, expected, JSON_COLUMNS.get(name, ()))
