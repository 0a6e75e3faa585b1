"""Readers and writers: Parquet tables, CSV files, message logs, JDBC."""
