WITH per_client AS (
  SELECT id_client, count(*) AS purchases, sum(montant) AS revenue, avg(montant) AS mean, min(date_achat) AS first, max(date_achat) AS last
  FROM fact_purchases GROUP BY 1
), favourites AS (
  SELECT id_client, produit, row_number() OVER (PARTITION BY id_client ORDER BY count(*) DESC, produit) AS place
  FROM fact_purchases WHERE produit IS NOT NULL GROUP BY 1, 2
)
SELECT c.id_client, c.pays, coalesce(p.purchases, 0) AS purchases, coalesce(p.revenue, 0) AS revenue, p.mean AS avg_order_value,
  p.first AS first_purchase, p.last AS last_purchase, date_diff('day', CAST(p.last AS DATE), DATE '2027-01-02') AS days_since_last, f.produit AS top_product
FROM silver_clients c LEFT JOIN per_client p ON p.id_client = c.id_client
LEFT JOIN favourites f ON f.id_client = c.id_client AND f.place = 1
