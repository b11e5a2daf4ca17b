"""I/O for Parquet tables, CSV files, configuration files and run folders."""
