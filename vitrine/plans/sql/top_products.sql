SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, produit) AS INTEGER) AS rank, produit, revenue, count FROM stats_by_product
) WHERE rank <= 20
