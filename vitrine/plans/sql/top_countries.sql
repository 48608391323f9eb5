SELECT CAST(row_number() OVER (ORDER BY revenue DESC, pays) AS INTEGER) AS rank, pays, revenue, transactions FROM revenue_by_country
