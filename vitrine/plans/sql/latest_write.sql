SELECT 'served_dim_client' AS table_name, (SELECT max(_written_at) FROM served_dim_client) AS latest_written_at UNION ALL
SELECT 'served_kpis', (SELECT max(_written_at) FROM served_kpis)
