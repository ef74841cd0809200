"""Batch jobs, grouped by domain.

A job is a function that takes `(spark, data_dir, ...)` and returns a DataFrame. An adjacent `.sql`
file of the same name holds an independent DuckDB reference query that tests compare it against.
"""
