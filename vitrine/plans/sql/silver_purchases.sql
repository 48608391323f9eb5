SELECT * FROM silver_purchases
