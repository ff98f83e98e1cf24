"""Batch jobs.

Each module provides reusable functions over DataFrames and paths, plus job entry points that take
``(spark, data_dir)``. A job reads its input tables from ``data_dir``, writes any data it needs to
store to a new working directory, and returns its result.

Each package's ``sql`` module defines equivalent DuckDB queries, which the tests use as a reference
for the job results.
"""
