"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` are job entry points: they read the input tables from ``data_dir``, write any
output tables to ``zones`` and return their result. Each ``*_sql`` module reimplements the jobs of the corresponding
module in DuckDB SQL, as an independent check of their results.
"""
