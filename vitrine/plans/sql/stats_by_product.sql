SELECT * FROM stats_by_product
