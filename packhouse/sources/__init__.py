"""Readers and writers for Parquet tables, the store, CSV sheets and marketplace workbooks."""
