SELECT date, sum(montant) AS revenue FROM fact_purchases
WHERE date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30' GROUP BY date
