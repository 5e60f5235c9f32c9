"""Named queries over a directory of tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that can be
expressed in plain SQL have a matching ``*_SQL`` constant with a DuckDB reference implementation,
written for clarity rather than scale. The tests compare each query against its reference SQL.
"""
