"""Readers: Parquet source tables, file listings, CSV lines and JSON records."""
