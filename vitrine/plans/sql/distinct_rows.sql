SELECT DISTINCT id_achat, id_client, date_achat, montant, produit FROM raw_purchases
