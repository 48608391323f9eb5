SELECT date, CAST(dayofmonth(date) AS INTEGER) AS day, CAST(week(date) AS INTEGER) AS week,
  CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year
FROM (SELECT DISTINCT CAST(date_achat AS DATE) AS date FROM silver_purchases)
