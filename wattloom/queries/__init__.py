"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

They run the library on the tables in ``wattloom.sources.datasets`` with standard arguments.
Queries that run a job write its output to a scratch directory and return that output.
"""
