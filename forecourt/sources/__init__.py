"""Data sources and sinks: CSV files, the region dictionary, Parquet tables and JDBC."""
