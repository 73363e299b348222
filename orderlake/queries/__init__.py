"""Entry points for running every job and report on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use new
directories under ``spark.checkpoint.dir`` and their own namespaces, never ``data_dir``.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant is a DuckDB reference
implementation, independent of the Spark code. The tests compare the two results.
"""
