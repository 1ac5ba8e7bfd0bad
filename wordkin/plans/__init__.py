"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables defined in :mod:`wordkin.sources.tables`. Queries that also
write files take an ``output`` directory, which defaults to a session-scoped temporary directory.
A query's ``*_SQL`` constant is its reference implementation in DuckDB SQL; tests compare the two.
"""
