"""Predefined queries: each takes a SparkSession and a feed directory and returns a DataFrame.

Queries that run a job use a temporary warehouse and return the job's output, so inputs are never
modified and no state is shared between calls. Each module has a matching `<name>_sql` module with
an independent DuckDB SQL implementation that the tests use as a reference.
"""
