WITH bought AS (
  SELECT DISTINCT id_client, produit FROM silver_purchases WHERE produit IS NOT NULL
), buyers AS (
  SELECT produit, count(*) AS n FROM bought GROUP BY 1
)
SELECT product_a, product_b, clients, a.n AS buyers_a, b.n AS buyers_b, clients * (SELECT count(DISTINCT id_client) FROM bought) / (a.n * b.n) AS lift
FROM (
  SELECT x.produit AS product_a, y.produit AS product_b, count(*) AS clients
  FROM bought x JOIN bought y ON x.id_client = y.id_client AND x.produit < y.produit GROUP BY 1, 2
) JOIN buyers a ON a.produit = product_a JOIN buyers b ON b.produit = product_b
