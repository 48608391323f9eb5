SELECT source, revenue, (SELECT total_revenue FROM kpis) AS kpi_revenue, (SELECT total_revenue FROM kpis) - revenue AS gap
FROM (
  SELECT 'agg_daily' AS source, coalesce(sum(revenue), 0) AS revenue FROM agg_daily UNION ALL
  SELECT 'agg_monthly', coalesce(sum(revenue), 0) FROM agg_monthly UNION ALL
  SELECT 'revenue_by_country', coalesce(sum(revenue), 0) FROM revenue_by_country UNION ALL
  SELECT 'stats_by_product', coalesce(sum(revenue), 0) FROM stats_by_product
)
