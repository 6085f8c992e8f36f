"""Readers and writers for the store, Parquet table directories, run files, CSV exports and the category list."""
