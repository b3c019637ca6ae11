"""Operators that turn a text corpus into training data for language models.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. Every operator treats null
text as empty, never truncates long texts, and returns no rows for empty input. Operators read only
their documented columns, so other columns can have any name.

Intermediate results are Parquet tables under ``spark.checkpoint.dir`` and survive executor loss.
"""
