-- 3-IQR fences over complete, non-negative lines (repeats counted).
SELECT q1, q3, q3 - q1 AS iqr, q1 - 3.0 * (q3 - q1) AS lower, q3 + 3.0 * (q3 - q1) AS upper
FROM (
  SELECT quantile_cont(montant, 0.25) AS q1, quantile_cont(montant, 0.75) AS q3
  FROM purchases_parsed
  WHERE id_achat IS NOT NULL AND id_client IS NOT NULL AND date_achat IS NOT NULL AND montant IS NOT NULL AND montant >= 0
)
