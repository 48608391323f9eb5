WITH reasons AS (
  SELECT p.source_file, p.line_no,
    CASE WHEN NOT (p.id_achat IS NOT NULL AND p.id_client IS NOT NULL AND p.date_achat IS NOT NULL AND p.montant IS NOT NULL) THEN 'missing'
         WHEN p.montant < 0 THEN 'negative'
         WHEN NOT coalesce(p.montant BETWEEN f.lower AND f.upper, false) THEN 'outlier'
         WHEN row_number() OVER (
           PARTITION BY p.id_achat, (p.montant >= 0 AND p.montant BETWEEN f.lower AND f.upper AND p.id_achat IS NOT NULL AND p.id_client IS NOT NULL AND p.date_achat IS NOT NULL AND p.montant IS NOT NULL)
           ORDER BY p.date_achat DESC NULLS FIRST, p.montant DESC NULLS LAST, p.produit DESC NULLS LAST, p.source_file DESC, p.line_no DESC) > 1 THEN 'superseded'
    END AS reason
  FROM purchases_parsed p, purchase_fences f
)
SELECT source_file, line_no, reason FROM reasons WHERE reason IS NOT NULL
