"""DataFrame -> DataFrame operators for cleaning, modeling, metrics, reports and serving."""
