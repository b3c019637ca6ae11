"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``flights.parquet``, ``flight_reports.parquet``, ``extract_lines.parquet`` and
``bucket_objects.parquet``. Queries that persist data write it under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a DuckDB reference statement named ``<QUERY>_SQL``. The
statement is written independently of the Spark code, and the tests compare their results.
"""
