SELECT 'raw_clients' AS table_name, true AS found, (SELECT count(*) FROM raw_clients) AS rows UNION ALL
SELECT 'raw_purchases', true, (SELECT count(*) FROM raw_purchases) UNION ALL
SELECT 'served_dim_client', true, (SELECT count(*) FROM served_dim_client) UNION ALL
SELECT 'served_kpis', true, (SELECT count(*) FROM served_kpis) UNION ALL
SELECT 'api_payloads', true, (SELECT count(*) FROM api_payloads) UNION ALL
SELECT 'stock', false, CAST(NULL AS BIGINT)
