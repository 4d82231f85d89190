"""Dashboard metrics, aggregated in Spark to the data each chart needs."""
