"""I/O helpers for Parquet tables, CSV files, keyed tables and the shared working directory."""
