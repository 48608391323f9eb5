SELECT * FROM (VALUES
  ('dim_client', 'id_client', ['_id', 'nom', 'email', 'pays', 'date_inscription']),
  ('dim_date', NULL, ['date', 'day', 'week', 'month', 'year']),
  ('fact_purchases', NULL, ['id_achat', 'id_client', 'date_achat', 'montant', 'produit', 'pays', 'date']),
  ('agg_daily', NULL, ['date', 'transactions', 'revenue', 'avg_ticket']),
  ('agg_monthly', NULL, ['year_month', 'revenue', 'revenue_prev', 'pct_change']),
  ('revenue_by_country', NULL, ['pays', 'revenue', 'transactions']),
  ('stats_by_product', NULL, ['produit', 'count', 'revenue', 'mean', 'median', 'std']),
  ('kpis', NULL, ['total_revenue', 'total_transactions', 'avg_order_value'])
) t(table_name, key_source, columns)
