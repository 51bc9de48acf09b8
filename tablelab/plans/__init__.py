"""Ready-made queries over the project's tables.

Each query is a function of ``(spark, tables_dir)`` returning a DataFrame.  Where the
result is exactly determined, the module also holds reference SQL for it (a constant
named after what it computes) over views named like the tables; the test suite runs
that SQL in DuckDB and compares.
"""
