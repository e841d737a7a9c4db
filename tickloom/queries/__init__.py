"""Predefined queries over a directory of market tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Any output is written
to a new directory in the session's shared scratch space. Queries that can be expressed in SQL are
paired with an independent DuckDB reference query, and the tests compare the two results.
"""
