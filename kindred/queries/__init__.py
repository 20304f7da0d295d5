"""Preconfigured queries that run the jobs on a folder of Parquet tables.

Each function takes `(spark, data_dir)` and returns a DataFrame. Any data it writes goes to the
run's scratch folder; call the jobs directly to choose the output location. The `*_sql` modules
provide equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
