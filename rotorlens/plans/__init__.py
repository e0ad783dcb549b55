"""Predefined queries. Each takes a SparkSession and a dataset's table directory, and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the written data. Each
module has a matching `<module>_sql` with equivalent DuckDB SQL, which the tests use as an independent reference.
"""
