"""Predefined queries: functions of ``(spark, data_dir)`` that wire the input tables to operators and jobs.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed
in SQL, an independent DuckDB reference implementation is stored alongside it.
"""
