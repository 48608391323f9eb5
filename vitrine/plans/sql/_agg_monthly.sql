SELECT year_month, revenue, revenue_prev,
  CASE WHEN revenue_prev <> 0 THEN (revenue - revenue_prev) / revenue_prev END AS pct_change
FROM (
  SELECT year_month, revenue, lag(revenue) OVER (ORDER BY year_month) AS revenue_prev
  FROM (SELECT strftime(date_achat, '%Y-%m') AS year_month, sum(montant) AS revenue FROM fact_purchases GROUP BY 1)
)
