-- Purchase fact: each clean purchase with its client's country and calendar date.
SELECT p.id_achat, p.id_client, p.date_achat, p.montant, p.produit, c.pays, CAST(p.date_achat AS DATE) AS date
FROM silver_purchases p LEFT JOIN silver_clients c ON p.id_client = c.id_client
