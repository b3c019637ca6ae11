"""Readers and writers for CSV files, Parquet tables, job outputs and shared scratch space."""
