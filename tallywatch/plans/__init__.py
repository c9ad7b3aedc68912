"""Batch jobs. Each takes ``(spark, data_dir, settings)`` and returns its result as a DataFrame.

``sql/`` holds equivalent DuckDB queries for the deterministic jobs; the tests compare the results.
"""
