SELECT produit, count(*) AS count, sum(montant) AS revenue, avg(montant) AS mean,
  quantile_cont(montant, 0.5) AS median, stddev_samp(montant) AS std
FROM fact_purchases WHERE produit IS NOT NULL GROUP BY produit
