"""Predefined queries and jobs over a data directory, each called as ``plan(spark, data_dir)``.

Plans that write output take an optional ``warehouse`` directory and default to a temporary one.
Where a plan can be expressed in SQL, the matching ``_sql`` module provides a DuckDB reference
query, and the tests assert that both return the same rows.
"""
