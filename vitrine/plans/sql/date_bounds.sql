SELECT coalesce((SELECT min(date) FROM agg_daily), (SELECT min(date) FROM fact_purchases)) AS first_date,
  coalesce((SELECT max(date) FROM agg_daily), (SELECT max(date) FROM fact_purchases)) AS last_date
