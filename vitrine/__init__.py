"""vitrine: retail ELT and reporting operators built on Spark DataFrames.

The package lands raw client and purchase files, cleans them into silver tables,
models them into a star schema with daily, monthly, country and product
aggregates, publishes the results to serving tables, and answers the reporting,
freshness and data-quality questions a dashboard asks.  Every operator is a
function from DataFrames (and column names) to a DataFrame, so Catalyst plans
the whole chain and the work spreads over the cluster.
"""

__version__ = "0.1.0"
