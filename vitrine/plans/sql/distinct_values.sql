SELECT DISTINCT 'pays' AS kind, pays AS value FROM fact_purchases WHERE pays IS NOT NULL UNION ALL
SELECT DISTINCT 'produit', produit FROM fact_purchases WHERE produit IS NOT NULL
