SELECT date, count(id_achat) AS transactions, coalesce(sum(montant), 0) AS revenue, avg(montant) AS avg_ticket
FROM fact_purchases WHERE date IS NOT NULL GROUP BY date
