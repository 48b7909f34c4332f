"""Predefined queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Queries read the raw tables, so none depends on an earlier run. To run many queries on the same
data, publish Silver once and pass it to the functions in ``civicmill.plans`` instead.

Most queries have an accompanying ``.sql`` file with the equivalent DuckDB SQL. The tests compare
the two results.
"""
