SELECT 'clients' AS target, source_file, count(*) AS rows FROM raw_clients GROUP BY source_file UNION ALL
SELECT 'achats', source_file, count(*) FROM raw_purchases GROUP BY source_file
