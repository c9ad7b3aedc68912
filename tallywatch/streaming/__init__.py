"""Streaming jobs. Each takes ``(spark, data_dir, settings)`` and returns its result table.

``sql/`` contains DuckDB queries that define the expected results once all input is processed.
"""
