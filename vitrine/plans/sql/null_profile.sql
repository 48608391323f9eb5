SELECT 'clients' AS table_name, 'id_client' AS column_name, count(*) FILTER (WHERE id_client IS NULL) AS nulls FROM silver_clients UNION ALL
SELECT 'clients' AS table_name, 'nom' AS column_name, count(*) FILTER (WHERE nom IS NULL) AS nulls FROM silver_clients UNION ALL
SELECT 'clients' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS nulls FROM silver_clients UNION ALL
SELECT 'clients' AS table_name, 'date_inscription' AS column_name, count(*) FILTER (WHERE date_inscription IS NULL) AS nulls FROM silver_clients UNION ALL
SELECT 'clients' AS table_name, 'pays' AS column_name, count(*) FILTER (WHERE pays IS NULL) AS nulls FROM silver_clients UNION ALL
SELECT 'achats', 'id_achat', count(*) FILTER (WHERE id_achat IS NULL) FROM silver_purchases UNION ALL
SELECT 'achats', 'id_client', count(*) FILTER (WHERE id_client IS NULL) FROM silver_purchases UNION ALL
SELECT 'achats', 'date_achat', count(*) FILTER (WHERE date_achat IS NULL) FROM silver_purchases UNION ALL
SELECT 'achats', 'montant', count(*) FILTER (WHERE montant IS NULL) FROM silver_purchases UNION ALL
SELECT 'achats', 'produit', count(*) FILTER (WHERE produit IS NULL) FROM silver_purchases
