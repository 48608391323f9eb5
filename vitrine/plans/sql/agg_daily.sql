SELECT * FROM agg_daily
