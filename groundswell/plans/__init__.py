"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A query binds tables and settings to a job or an operator. Output is written to a new subdirectory of
the cluster's shared directory, never to the data directory. Where a query can be expressed in SQL, the
matching ``*_sql`` module provides a DuckDB reference query, and the tests compare the two results.
"""
