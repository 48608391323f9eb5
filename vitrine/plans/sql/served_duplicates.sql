SELECT 'served_kpis' AS collection, (SELECT count(*) FROM served_kpis) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM served_kpis)) AS distinct_rows,
  (SELECT count(*) FROM served_kpis) - (SELECT count(*) FROM (SELECT DISTINCT * FROM served_kpis)) AS duplicate_rows UNION ALL
SELECT 'served_dim_client', (SELECT count(*) FROM served_dim_client), (SELECT count(*) FROM (SELECT DISTINCT * FROM served_dim_client)),
  (SELECT count(*) FROM served_dim_client) - (SELECT count(*) FROM (SELECT DISTINCT * FROM served_dim_client))
