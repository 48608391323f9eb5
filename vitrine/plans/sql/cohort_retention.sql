WITH signed AS (
  SELECT id_client, date_inscription AS since, strftime(date_inscription, '%Y-%m') AS cohort FROM silver_clients WHERE date_inscription IS NOT NULL
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM signed GROUP BY 1
)
SELECT cohort, months_since, cohort_size, active_clients, revenue, active_clients / cohort_size AS retention
FROM (
  SELECT s.cohort, date_diff('month', s.since, f.date_achat) AS months_since, count(DISTINCT f.id_client) AS active_clients, sum(f.montant) AS revenue
  FROM fact_purchases f JOIN signed s ON s.id_client = f.id_client GROUP BY 1, 2
) JOIN sizes USING (cohort)
