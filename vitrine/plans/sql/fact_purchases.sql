SELECT * FROM fact_purchases
