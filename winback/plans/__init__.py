"""Batch jobs. Each takes a SparkSession and the shop's data directory, and returns a DataFrame.

Each module has a matching ``<module>_sql`` with reference queries in plain DuckDB SQL. The queries
favour clarity over scalability; the tests compare every job's output with its reference query.
"""
