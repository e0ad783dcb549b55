"""Wind-turbine telemetry analytics on Spark: streaming feeds, batch reports and machine learning models."""
