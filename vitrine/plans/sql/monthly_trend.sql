SELECT year_month, CAST(year_month || '-01' AS TIMESTAMP) AS month_start, revenue, pct_change FROM agg_monthly
