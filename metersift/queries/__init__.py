"""Predefined queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that write output use a new scratch directory. The ``*_SQL`` constants are independent reference
implementations in DuckDB SQL, run against views named after the tables; the tests compare the two results.
"""
