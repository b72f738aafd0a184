"""Ready-made queries and jobs over a folder of shop tables.

Each ``*_query(spark, root)`` function reads the tables it needs from
``root`` with their declared schemas and returns the result DataFrame with
the shop's default parameters.  The modules also hold, as top-level SQL
constants, an independent statement of what each query returns, written for
DuckDB over the same tables; the test suite compares the two.
"""
