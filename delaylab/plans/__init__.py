"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write output also take ``output_dir``, which defaults to a temporary directory that
exists for the lifetime of the application. Each module has a matching ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as an independent reference.
"""
