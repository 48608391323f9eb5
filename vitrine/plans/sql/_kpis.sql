SELECT coalesce(sum(montant), 0) AS total_revenue, count(*) AS total_transactions,
  CASE WHEN count(*) = 0 THEN 0 ELSE avg(montant) END AS avg_order_value
FROM fact_purchases
