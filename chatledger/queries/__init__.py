"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of raw tables.

Queries that write tables use a new scratch directory; call the functions in ``jobs``,
``streaming`` and ``models`` to choose the output paths yourself. Queries that can be expressed in SQL
have a matching ``*_SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""
