SELECT * FROM agg_monthly
