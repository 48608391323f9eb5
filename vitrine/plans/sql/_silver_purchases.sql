-- Clean purchases: complete, non-negative, inside the fences, latest version per id.
SELECT id_achat, id_client, date_achat, montant, produit
FROM (
  SELECT p.*, row_number() OVER (
    PARTITION BY id_achat
    ORDER BY date_achat DESC NULLS FIRST, montant DESC NULLS LAST, produit DESC NULLS LAST, source_file DESC, line_no DESC
  ) AS rn
  FROM purchases_parsed p, purchase_fences f
  WHERE p.id_achat IS NOT NULL AND p.id_client IS NOT NULL AND p.date_achat IS NOT NULL AND p.montant IS NOT NULL
    AND p.montant >= 0 AND p.montant BETWEEN f.lower AND f.upper
)
WHERE rn = 1
