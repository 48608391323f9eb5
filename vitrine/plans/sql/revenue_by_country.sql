SELECT * FROM revenue_by_country
