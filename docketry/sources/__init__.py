"""Data sources and sinks: upload folders, Parquet datasets, catalog tables and scratch storage."""
