SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY date_achat DESC NULLS LAST, id_achat DESC) AS INTEGER) AS rank,
    id_achat, id_client, date_achat, montant, produit, pays
  FROM fact_purchases
) WHERE rank <= 100
