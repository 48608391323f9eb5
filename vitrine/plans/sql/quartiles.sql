SELECT produit, quantile_cont(montant, 0.25) AS q1, quantile_cont(montant, 0.5) AS q2, quantile_cont(montant, 0.75) AS q3
FROM fact_purchases WHERE produit IS NOT NULL GROUP BY produit
