"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``NAME_sql`` module holds equivalent DuckDB SQL for the queries in ``NAME``, where possible.
"""
