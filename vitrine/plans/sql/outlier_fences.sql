SELECT f.q1, f.q3, f.iqr, f.lower, f.upper,
  count(*) FILTER (WHERE p.montant < f.lower) AS rows_below,
  count(*) FILTER (WHERE p.montant BETWEEN f.lower AND f.upper) AS rows_inside,
  count(*) FILTER (WHERE p.montant > f.upper) AS rows_above
FROM purchases_parsed p, purchase_fences f
WHERE p.id_achat IS NOT NULL AND p.id_client IS NOT NULL AND p.date_achat IS NOT NULL AND p.montant IS NOT NULL AND p.montant >= 0
GROUP BY f.q1, f.q3, f.iqr, f.lower, f.upper
