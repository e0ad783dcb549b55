"""Models trained on the archive. Each is fitted by Spark aggregation and applied as a column expression."""
