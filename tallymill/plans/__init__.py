"""Report definitions, one package per domain.

In each package, the report modules contain DataFrame transformations, `queries` binds them to the
tables in a data directory, and `sql` provides the equivalent DuckDB reference queries used by tests.
"""
