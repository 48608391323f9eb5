SELECT id_achat, date_achat, montant, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY id_achat ORDER BY date_achat DESC NULLS FIRST, source_file DESC, line_no DESC) AS rn
  FROM purchases_parsed WHERE id_achat IS NOT NULL
) WHERE rn = 1
