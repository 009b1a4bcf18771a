"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)``, passes the directory's input tables to operators or a job,
and returns the result. Jobs run against a fresh warehouse in the shared scratch directory,
so the data directory is never modified.

The ``*_sql`` modules provide DuckDB SQL reference implementations, and the tests compare the results.
"""
