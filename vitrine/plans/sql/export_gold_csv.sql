SELECT 'dim_client' AS table_name, (SELECT count(*) FROM silver_clients) AS rows UNION ALL
SELECT 'dim_date', (SELECT count(DISTINCT CAST(date_achat AS DATE)) FROM silver_purchases) UNION ALL
SELECT 'fact_purchases', (SELECT count(*) FROM fact_purchases) UNION ALL
SELECT 'agg_daily', (SELECT count(*) FROM agg_daily) UNION ALL
SELECT 'agg_monthly', (SELECT count(*) FROM agg_monthly) UNION ALL
SELECT 'revenue_by_country', (SELECT count(*) FROM revenue_by_country) UNION ALL
SELECT 'stats_by_product', (SELECT count(*) FROM stats_by_product) UNION ALL
SELECT 'kpis', (SELECT count(*) FROM kpis)
