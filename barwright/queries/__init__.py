"""Predefined queries that run every job and report against a dataset directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
