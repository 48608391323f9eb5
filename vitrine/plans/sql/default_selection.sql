SELECT kind, CAST(rank AS INTEGER) AS rank, value FROM (
  SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value) AS rank FROM (
    SELECT DISTINCT 'pays' AS kind, pays AS value FROM revenue_by_country WHERE pays IS NOT NULL UNION ALL
    SELECT DISTINCT 'produit', produit FROM stats_by_product WHERE produit IS NOT NULL
  )
) WHERE rank <= 5
