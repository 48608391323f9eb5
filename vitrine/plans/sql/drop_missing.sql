SELECT * FROM purchases_parsed WHERE id_achat IS NOT NULL AND id_client IS NOT NULL AND date_achat IS NOT NULL AND montant IS NOT NULL
