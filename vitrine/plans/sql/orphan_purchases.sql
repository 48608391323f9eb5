SELECT id_achat, id_client, date_achat, montant FROM fact_purchases f
WHERE NOT EXISTS (SELECT 1 FROM silver_clients c WHERE c.id_client = f.id_client)
