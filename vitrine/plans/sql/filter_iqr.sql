SELECT p.* FROM purchases_parsed p, purchase_fences f
WHERE p.id_achat IS NOT NULL AND p.id_client IS NOT NULL AND p.date_achat IS NOT NULL AND p.montant IS NOT NULL AND p.montant >= 0 AND p.montant BETWEEN f.lower AND f.upper
