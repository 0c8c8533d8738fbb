"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write models, splits or
reports also take an ``output`` folder and log its path. It defaults to a new folder under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference SQL for the matching
query module, and the tests compare their results.
"""
