SELECT total_revenue, total_transactions, avg_order_value, _written_at FROM served_kpis UNION ALL
SELECT total_revenue, total_transactions, avg_order_value, TIMESTAMP '2027-01-02 02:00:00' FROM kpis
