"""Named queries. Each takes a SparkSession and a directory of Parquet extracts, and returns a DataFrame.

Queries only connect sources to operators. Those that write output also take a ``target`` directory,
which defaults to a scratch directory that lasts until the application ends. Queries that can be
expressed in SQL have an adjacent SQL file of the same name; see ``specs``.
"""
