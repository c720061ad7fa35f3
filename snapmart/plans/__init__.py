"""The warehouse's batch jobs and reports, one package per subject area.

Each package implements its logic as DataFrame transformations. Its ``queries`` module runs them on
a directory of input tables, and its ``duckdb_sql`` module provides the equivalent reference SQL.
"""
