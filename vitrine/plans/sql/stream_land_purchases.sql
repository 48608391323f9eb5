SELECT id_achat, id_client, date_achat, montant, produit, source_file, line_no FROM raw_purchases
