WITH stamped AS (
    SELECT '/dim_client' AS endpoint, max(_written_at) AS newest FROM served_dim_client
    UNION ALL SELECT '/kpis', max(_written_at) FROM served_kpis
)
SELECT '/dim_client' AS endpoint, 'data' AS part,
       CAST(json_object('nom', nom, 'email', email, 'pays', pays, 'date_inscription', regexp_replace(strftime(date_inscription, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', '')) AS VARCHAR) AS json
FROM served_dim_client
UNION ALL
SELECT '/kpis', 'data', CAST(json_object('total_revenue', total_revenue, 'total_transactions', total_transactions, 'avg_order_value', avg_order_value) AS VARCHAR)
FROM served_kpis
UNION ALL
SELECT endpoint, 'meta', CAST(json_object('latest_written_at', regexp_replace(strftime(newest, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', ''), 'api_time', '2027-01-02T02:00:05') AS VARCHAR)
FROM stamped
