SELECT 'clients' AS table_name, (SELECT count(*) FROM raw_clients) AS rows_before, (SELECT count(*) FROM silver_clients) AS rows_after,
  (SELECT count(*) FROM raw_clients) - (SELECT count(*) FROM silver_clients) AS rows_removed UNION ALL
SELECT 'achats', (SELECT count(*) FROM raw_purchases), (SELECT count(*) FROM silver_purchases),
  (SELECT count(*) FROM raw_purchases) - (SELECT count(*) FROM silver_purchases)
