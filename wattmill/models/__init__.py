"""Statistical models fitted from distributed Spark aggregations."""
