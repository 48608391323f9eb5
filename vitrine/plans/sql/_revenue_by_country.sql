SELECT pays, sum(montant) AS revenue, count(*) AS transactions
FROM fact_purchases WHERE pays IS NOT NULL GROUP BY pays
