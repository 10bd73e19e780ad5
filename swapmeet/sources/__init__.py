"""Data sources and sinks: Parquet directories, CSV files, catalog tables and job outputs."""
