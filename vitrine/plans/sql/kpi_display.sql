WITH summary AS (
SELECT * FROM (WITH stored AS (SELECT * FROM served_kpis ORDER BY _written_at DESC, total_revenue DESC LIMIT 1),
f AS (
  SELECT coalesce(sum(montant), 0) AS r, count(*) AS n, count(DISTINCT id_client) AS u FROM fact_purchases
)
SELECT
  CASE WHEN (SELECT count(*) FROM stored) > 0 THEN (SELECT total_revenue FROM stored) ELSE r END AS total_revenue,
  CASE WHEN (SELECT count(*) FROM stored) > 0 THEN (SELECT total_transactions FROM stored) ELSE n END AS total_transactions,
  CASE WHEN (SELECT count(*) FROM stored) > 0 THEN (SELECT avg_order_value FROM stored) ELSE CASE WHEN n = 0 THEN 0 ELSE r / n END END AS avg_order_value,
  u AS unique_customers
FROM f))
SELECT CAST(CAST(CAST(total_revenue AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ' ' || chr(8364) AS revenue_text, CAST(CAST(CAST(avg_order_value AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ' ' || chr(8364) AS avg_text,
  CAST(total_transactions AS VARCHAR) AS transactions_text,
  coalesce(strftime((SELECT max(_written_at) FROM served_kpis), '%Y-%m-%d %H:%M:%S'), 'N/A') AS updated_text
FROM summary
